"""Language identification by comparing compressed sizes across per-language dictionaries."""

from collections.abc import Iterator, Mapping

import pyarrow as pa
import zstandard

from newsloom.llm.kernels.batches import iter_text_slices

UNDETERMINED = "und"
PREDICTION_TYPE = "struct<lang_pred string, score double>"

_ASCII_LETTERS_ONLY = bytes(
    byte if byte >= 0x80 or chr(byte).isalpha() else 0x20 for byte in range(0x100)
)
# zstandard leaves short input uncompressed unless it can save a few bytes, so without padding all languages would tie.
_FRAME_PADDING = b" " * 64
# A dictionary helps mostly at the start of a frame, before back-references into the text take over. Short frames
# weight all parts of a text about equally and keep the savings proportional to its length.
_FRAME_BYTES = 2**12


def extract_words(text: str) -> list[bytes]:
    """Return lowercased words, dropping ASCII digits and punctuation because they carry little language signal."""
    return text.lower().encode().translate(_ASCII_LETTERS_ONLY).split()


def _split_into_frames(text: str) -> list[bytes]:
    """Split a text's words into consecutive padded segments, each to be compressed as a separate frame."""
    data = b" ".join([b"", *extract_words(text), b""])
    return [
        data[start : start + _FRAME_BYTES] + _FRAME_PADDING
        for start in range(0, len(data), _FRAME_BYTES)
    ]


def _build_compressor(content: bytes, level: int) -> zstandard.ZstdCompressor:
    params = zstandard.ZstdCompressionParameters.from_level(
        level,
        dict_size=len(content),
        min_match=4,
        format=zstandard.FORMAT_ZSTD1_MAGICLESS,
        write_content_size=False,
    )
    dictionary = zstandard.ZstdCompressionDict(content, zstandard.DICT_TYPE_RAWCONTENT)
    dictionary.precompute_compress(compression_params=params)
    return zstandard.ZstdCompressor(dict_data=dictionary, compression_params=params)


def predict_languages(
    dictionaries: Mapping[str, bytes], level: int, batches: Iterator[pa.Array]
) -> Iterator[pa.Array]:
    """Predict the best-compressing language for each non-null text, scored by relative savings over the runner-up."""
    compressors = {
        lang: _build_compressor(_FRAME_PADDING + content + b" ", level)
        for lang, content in dictionaries.items()
    }

    def predict(text: str) -> tuple[str, float]:
        if not compressors or not any(map(str.isalpha, text)):
            return UNDETERMINED, 0.0
        frames = _split_into_frames(text)
        sizes = (
            (sum(len(compressor.compress(frame)) for frame in frames), lang)
            for lang, compressor in compressors.items()
        )
        (best_size, best_lang), *runners_up = sorted(sizes)
        return best_lang, 1 - best_size / runners_up[0][0] if runners_up else 1.0

    result_type = pa.struct([("lang_pred", pa.string()), ("score", pa.float64())])
    for texts in batches:
        yield pa.array(
            [
                predict(text)
                for part in iter_text_slices(texts)
                for text in part.to_pylist()
            ],
            result_type,
        )

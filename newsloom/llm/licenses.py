"""License notice detection in pure Spark SQL.

A notice is a tiny part of its document, so whole-document similarity would miss it. Instead, texts are split into
short overlapping windows, and templates into pieces guaranteed to fit within one window. MinHash LSH on the windows
retrieves candidate templates, and a candidate matches if the text contains enough of its word shingles. The cost per
text doesn't grow with the number of templates.
"""

import math
import random
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    array_intersect,
    array_repeat,
    coalesce,
    col,
    collect_set,
    concat_ws,
    explode,
    get,
    greatest,
    least,
    lit,
    lower,
    posexplode,
    regexp_extract_all,
    sequence,
    shiftrightunsigned,
    sort_array,
    transform,
    when,
    xxhash64,
)

from newsloom.functions.common import bind_once, typed_literal
from newsloom.llm.columns import pack_row, unpack_row
from newsloom.llm.license_templates import TEMPLATES, LicenseTemplate
from newsloom.runtime import broadcast_if_small, materialize, materialize_as_parquet

_MATCHES_TYPE = "array<struct<license string, containment double>>"


@dataclass(frozen=True)
class LicenseScanSettings:
    """Match threshold and MinHash LSH parameters for license detection.

    A template matches if the text contains at least ``min_containment`` of its ``shingle_words``-word shingles.

    ``window`` and ``piece`` are sizes in shingles; a template shorter than ``piece`` is a single piece. A notice
    with one intact piece is missed with probability at most ``miss_probability``. With the defaults, this covers
    any notice with under a third of its shingles altered. The LSH bands use up to ``max_hashes`` hash functions.
    """

    min_containment: float = 0.8
    shingle_words: int = 3
    window: int = 8
    piece: int = 3
    miss_probability: float = 1e-4
    max_hashes: int = 128
    seed: int = 0

    def __post_init__(self):
        if not (
            1 <= self.piece < self.window
            and self.shingle_words >= 1
            and 0 < self.miss_probability < 1
        ):
            raise ValueError(
                "A piece must be shorter than a window, and the miss probability between 0 and 1."
            )

    def bands(self, piece_size: int, band_size: int) -> int:
        """Return the number of ``band_size``-hash bands needed for a piece to collide with a window containing it."""
        return math.ceil(
            math.log(self.miss_probability)
            / math.log1p(-((piece_size / self.window) ** band_size))
        )

    def rows_per_band(self, piece_size: int) -> int:
        """Return the largest (most selective) band size that fits within ``max_hashes``."""
        feasible_sizes = [
            size
            for size in range(1, 9)
            if size * self.bands(piece_size, size) <= self.max_hashes
        ]
        if not feasible_sizes:
            raise ValueError(
                "The shortest template needs more hashes; raise max_hashes or narrow the window."
            )
        return max(feasible_sizes)


def _map_shingles(
    text: Column | str, settings: LicenseScanSettings, combine: Callable[..., Column]
) -> Column:
    """Apply ``combine`` to the lowercased words of each shingle in a text."""

    def build_shingles(words: Column) -> Column:
        placeholders = array_repeat(lit(0), F.size(words) - settings.shingle_words + 1)
        return transform(
            placeholders,
            lambda _, start: combine(
                *(words[start + k] for k in range(settings.shingle_words))
            ),
        )

    return bind_once(
        regexp_extract_all(lower(text), lit(r"[\p{L}\p{N}]+"), 0), build_shingles
    )


def _join_words(*words: Column) -> Column:
    return concat_ws(" ", *words)


def _hash_words(*words: Column) -> Column:
    """Hash words to 31 bits so that the result can be multiplied without overflow."""
    return shiftrightunsigned(xxhash64(*words), 33)


def _compute_band_keys(
    texts: DataFrame,
    settings: LicenseScanSettings,
    width: int,
    step: int,
    multipliers: Column,
    band_size: int,
) -> DataFrame:
    """Compute a ``band_key`` per band and window of ``width`` shingles. Bands are identified by their odd multiplier."""
    last_start = greatest(F.size("hashes") - width + step - 1, lit(0))
    window_bands = (
        texts.withColumn("hashes", _map_shingles("text", settings, _hash_words))
        .withColumn("start", explode(sequence(lit(0), last_start, lit(step))))
        .withColumn("band", explode(multipliers))
    )
    shingle_hashes = [get("hashes", col("start") + offset) for offset in range(width)]

    def min_hash(band_row: int) -> Column:
        multiplier = col("band").bitwiseXOR(2 * random.Random(band_row).getrandbits(31))
        return least(
            lit(2**32),
            *(
                (shingle_hash * multiplier).bitwiseAND(2**32 - 1)
                for shingle_hash in shingle_hashes
            ),
        )

    return window_bands.withColumn(
        "band_key", xxhash64("band", *map(min_hash, range(band_size)))
    )


def _create_template_df(
    spark: SparkSession, templates: Sequence[LicenseTemplate]
) -> DataFrame:
    texts = typed_literal([template.text for template in templates], "array<string>")
    return spark.range(1, numPartitions=1).select(
        posexplode(texts).alias("template", "text")
    )


def _find_candidate_templates(
    texts: DataFrame,
    template_df: DataFrame,
    shingle_counts: Sequence[int],
    settings: LicenseScanSettings,
) -> DataFrame:
    """Return the ``key`` and candidate template indices (``candidates``) of each text with an LSH collision."""
    piece_sizes = [min(count, settings.piece) for count in shingle_counts]
    band_size = settings.rows_per_band(min(piece_sizes))
    band_counts = [settings.bands(piece_size, band_size) for piece_size in piece_sizes]
    rng = random.Random(settings.seed)
    multipliers = typed_literal(
        [rng.getrandbits(32) | 1 for _ in range(max(band_counts))], "array<long>"
    )

    template_multipliers = F.slice(
        multipliers, 1, typed_literal(band_counts, "array<int>")[col("template")]
    )
    lsh_index = (
        _compute_band_keys(
            template_df, settings, settings.piece, 1, template_multipliers, band_size
        )
        .select("band_key", "template")
        .distinct()
    )
    windows = _compute_band_keys(
        texts,
        settings,
        settings.window,
        settings.window - settings.piece + 1,
        multipliers,
        band_size,
    )
    collisions = windows.select("key", "band_key").join(
        broadcast_if_small(materialize(lsh_index)), "band_key"
    )
    return materialize_as_parquet(
        collisions.groupBy("key").agg(collect_set("template").alias("candidates"))
    )


def _select_best_per_family(matches: Column) -> Column:
    def is_best(match: Column) -> Column:
        better_matches = F.filter(
            matches, lambda other: other["containment"] > match["containment"]
        )
        return ~array_contains(better_matches["family"], match["family"])

    best_matches = transform(
        F.filter(matches, is_best), lambda match: match.dropFields("family")
    )
    return sort_array(array_distinct(best_matches))


def _verify_candidates(
    text: Column, candidates: Column, settings: LicenseScanSettings
) -> Column:
    def find_matches(shingles: Column) -> Column:
        def with_containment(template: Column) -> Column:
            containment = F.size(
                array_intersect(shingles, template["shingles"])
            ) / F.size(template["shingles"])
            return template.withField("containment", containment).dropFields("shingles")

        return F.filter(
            transform(candidates, with_containment),
            lambda match: match["containment"] >= settings.min_containment,
        )

    return bind_once(
        bind_once(_map_shingles(text, settings, _join_words), find_matches),
        _select_best_per_family,
    )


def with_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    settings: LicenseScanSettings = LicenseScanSettings(),
) -> DataFrame:
    """Add ``licenses``, an array of (``license``, ``containment``), to a DataFrame with ``doc_id`` and ``text``.

    Matching ignores case, punctuation and line breaks, and a notice may appear anywhere in a text of any length.
    Only the licenses with the highest containment in each family are listed, including ties. The array is sorted,
    and is empty if the text is null or has no notice. Every template must have at least one shingle.
    """
    template_df = _create_template_df(docs.sparkSession, templates)
    shingles = dict(
        template_df.select(
            "template", array_distinct(_map_shingles("text", settings, _join_words))
        ).collect()
    )
    if not shingles or not all(shingles.values()):
        raise ValueError(
            f"There must be templates, each of at least {settings.shingle_words} words."
        )
    template_lookup = typed_literal(
        [
            template._asdict() | {"shingles": shingles[index]}
            for index, template in enumerate(templates)
        ],
        "array<struct<family string, license string, shingles array<string>>>",
    )

    join_key = xxhash64("doc_id", "text")
    shingle_counts = [len(shingles[index]) for index in range(len(templates))]
    candidates = _find_candidate_templates(
        docs.select(join_key.alias("key"), "text"),
        template_df,
        shingle_counts,
        settings,
    )
    rows = pack_row(docs, key=join_key).join(
        broadcast_if_small(candidates), "key", "left"
    )
    matches = _verify_candidates(
        col("row.text"),
        transform("candidates", lambda index: template_lookup[index]),
        settings,
    )
    licenses = coalesce(
        when(col("candidates").isNotNull(), matches), array().cast(_MATCHES_TYPE)
    )
    return unpack_row(rows.withColumn("licenses", licenses), "licenses")

"""Small input tables covering edge cases. All data, including the corrupted text, is synthetic."""

import json
import random
import uuid
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from newsloom.sources.schemas import LOG_COLUMNS, NEWS_COLUMNS

_LOG_SCHEMA = pa.schema(
    [("impression_id", pa.int64()), *((name, pa.string()) for name in LOG_COLUMNS[1:])]
)
_NEWS_SCHEMA = pa.schema([(name, pa.string()) for name in NEWS_COLUMNS])
_LINES_SCHEMA = pa.schema([("line_no", pa.int64()), ("line", pa.string())])
_ENTRY_TYPE = pa.struct([("news_id", pa.string()), ("score", pa.float64())])
_SCHEMAS = {
    "behaviors": _LOG_SCHEMA,
    "dev_behaviors": _LOG_SCHEMA,
    "news": _NEWS_SCHEMA,
    "dev_news": _NEWS_SCHEMA,
    "ranked_lists": pa.schema(
        [
            ("user_id", pa.string()),
            ("ranker", pa.string()),
            ("entries", pa.list_(_ENTRY_TYPE)),
        ]
    ),
    "weight_configs": pa.schema(
        [
            ("config_name", pa.string()),
            *((name, pa.float64()) for name in ("tfidf", "entity", "als", "knowledge")),
        ]
    ),
    "stop_words": pa.schema([("word", pa.string())]),
}

_WORDS = "harbour ferry storm council vote budget match goal league recipe oven garden market share the of".split()
_random = random.Random(7)


def append_parquet_file(data_dir: Path, table_name: str, rows: list[tuple]) -> None:
    """Append ``rows`` to a table as a single Parquet file."""
    schema = _SCHEMAS.get(table_name, _LINES_SCHEMA)
    table_dir = data_dir / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    pq.write_table(
        pa.Table.from_pylist(records, schema), table_dir / f"{uuid.uuid4().hex}.parquet"
    )


def _entities_json(*entity_ids: str) -> str:
    return json.dumps(
        [{"Label": "Someone", "WikidataId": entity_id} for entity_id in entity_ids]
    )


def _article(
    news_id,
    title,
    abstract=None,
    title_entities="[]",
    abstract_entities="[]",
    category="civic",
    subcategory="town",
):
    return (
        news_id,
        category,
        subcategory,
        title,
        abstract,
        "https://paper.example/a",
        title_entities,
        abstract_entities,
    )


def _random_article(news_id: str) -> tuple:
    title, abstract = (" ".join(_random.choices(_WORDS, k=count)) for count in (3, 7))
    entities = (
        _entities_json(
            *(f"E{_random.randrange(9)}" for _ in range(_random.randrange(3)))
        )
        for _ in range(2)
    )
    return _article(
        news_id,
        title.title(),
        abstract + ".",
        *entities,
        category=_random.choice(["civic", "arena"]),
    )


NEWS = [
    *(_random_article(f"N{i}") for i in range(20)),
    *(
        _article(f"copy{i}", "Ferry storm", "Harbour shut.", _entities_json("E1", "E2"))
        for i in range(13)
    ),
    _article(
        "A-B",
        "The Café, open!",
        "see HTTP://a.example http and http://b.example now",
        category="Civic",
    ),
    _article("n1", None, None, None, None, None, None),
    _article("stops", "The of", None, "null", "", category="unknown", subcategory=""),
    _article("marks", "?!", " ", _entities_json("zero"), category="cívic"),
    _article(
        "Ünï",
        '"Open  quote \\ Привет 📰 мир',
        "Привет мир_2 x café\tvote\nvote",
        _entities_json("E1", "E1", "none"),
    ),
    _article(
        "𝔘", "  vote Café", "goal " * 300 + "📰", _entities_json("none", "É", "e1")
    ),
    _article("ｚ", "cut off", "", _entities_json("E1")[:-1], _entities_json("E3")),
    _article(
        "bare", "bare object", None, '{"WikidataId": "E1"}', '[1, {"WikidataId": "E2"}]'
    ),
    _article(
        "mixed",
        "mixed",
        None,
        '[{"WikidataId": "E1"}, null]',
        '[{"WikidataId": "E2"}, "x"]',
    ),
    _article(
        "trailing",
        "trailing",
        None,
        _entities_json("E1") + " x",
        "[{'WikidataId': 'E2'}]",
    ),
    _article(
        "types",
        "types",
        None,
        '[{"WikidataId": 5}, {"wikidataid": "E1"}, {"WikidataId": null}, {"WikidataId": "E4"}]',
    ),
]
NEWS += [NEWS[0], NEWS[0], NEWS[34]]
_IDS = sorted({row[0] for row in NEWS} | {"ghost", "D1", "D2"})

DEV_NEWS = [
    NEWS[1],
    NEWS[34],
    _random_article("N2"),
    _article("ｚ", "cut off", None, _entities_json("E1")[:-1], _entities_json("E3")),
    *[_random_article("D1")] * 2,
    _article("D2", "Unseen words only"),
]


def _random_impression(impression_id: int, user_id: str) -> tuple:
    history = " ".join(_random.choices(_IDS, k=_random.choice([1, 2, 5, 12, 70])))
    impressions = " ".join(
        f"{news_id}-{int(_random.random() < 0.3)}"
        for news_id in _random.choices(_IDS, k=_random.randint(1, 16))
    )
    log_time = f"9/29/2024 {_random.choice([1, 11, 12])}:05:08 {_random.choice('AP')}M"
    return (impression_id, user_id, log_time, history, impressions)


BEHAVIORS = [
    *(
        _random_impression(
            5_000_000_000 + 9_000_000 * i, "U1" if i % 3 == 0 else f"U{i % 25}"
        )
        for i in range(75)
    ),
    (1, "nothing", None, None, None),
    (2, "blank", "", "   ", " "),
    (
        3,
        "broken",
        "2/30/2024 1:00:00 AM",
        " N1  N2 ",
        "-1 N5 N5- N5-x N5-10  A-B-1 --0 N3-0 ",
    ),
    (
        4,
        "undecided",
        "9/29/2024 13:05:08 PM",
        "N1 N1 ghost",
        "N2-1 N3-0 N2-0 N3-1 N4-1 N4-1",
    ),
    (5, "lost", "0/0/0000 0:00:00 AM", "ghost", "N1-1 N2-0"),
    (6, "single", "1727434303", "n1 stops", "N1-1"),
    (7, "u1", "09/29/2024 01:05:08 AM", "N1", "ghost-1"),
    (8, "emptied", "9/29/2024 9:05:60 PM", "N1 N2 N3", "N4-1 N5-1"),
    (9, "emptied", "9/29/2024 9:05:08 pm", None, "N4"),
    (10, "fresh", "9/29/2024 9:05:08 PM\n", None, "copy1-1 copy2-0 N1-1"),
    (11, "tied", "3/10/2024 2:30:00 AM", "copy1", "copy3-0 copy2-1 copy4-0"),
]
BEHAVIORS += [BEHAVIORS[0], BEHAVIORS[74], BEHAVIORS[82], BEHAVIORS[82]]

DEV_BEHAVIORS = [
    _random_impression(6_000_000_000 + i, f"U{15 + i % 20}") for i in range(30)
]
DEV_BEHAVIORS += [
    DEV_BEHAVIORS[3],
    (1, "nothing", None, None, None),
    (2, "newcomer", None, None, "D1-1 ghost-0 D1-0"),
]


def as_line(row: tuple) -> str:
    """Format a row as a tab-separated line."""
    return "\t".join("" if value is None else str(value) for value in row)


def _with_line_numbers(lines: list[str], first: int = 1) -> list[tuple]:
    return [(first + 3 * i, line) for i, line in enumerate(lines)][::-1]


BEHAVIOR_LINES = _with_line_numbers(
    [
        "\t".join(LOG_COLUMNS),
        as_line(BEHAVIORS[0]),
        "7000000000\tU2\t\tN1  N2\tN3-1 bad",
        "7000000000\tU2\t\tN4\tN5-0",
        "6\tsingle\t\tN9\tN9-0",
        "0010\temptied\tsoon\t \t",
        "12\tarrival\t\t\t",
        "",
        "13\tcut",
        "14\textra\t\t\t\t",
        "15\t\t\t\t",
        "\tnobody\t\t\t",
        " 16\tpadded\t\t\t",
        "١٧\tforeign\t\t\t",
        "1234567890123456789\tlong\t\t\t",
    ]
)

NEWS_LINES = _with_line_numbers(
    [
        *map(as_line, NEWS + DEV_NEWS),
        "",
        "N1\tcut",
        as_line(NEWS[2]) + "\t",
        as_line(_article("", "No id")),
    ]
)

ENTITY_LINES = _with_line_numbers(
    [
        "alone",
        "E0\tnan\t1",
        *(
            f"E{i}\t" + "".join(f"{_random.gauss(0, 1):.4f}\t" for _ in range(3))
            for i in range(8)
        ),
        " E1  1e-1 \t+.5 -2.",
        "E2\t1\t2",
        "E3\t0,25\t1\t1",
        "E4\t1f\t0x1p3\t1",
        "E5\t1e999\t1\t1",
        "E6\t1\t-\t1",
        "",
        "zero\t0\t0\t-0.0",
    ],
    first=500,
)


def _entries(*pairs: tuple) -> list[dict]:
    return [{"news_id": news_id, "score": score} for news_id, score in pairs]


def _random_ranked_list(user_id: str, ranker: str) -> tuple:
    news_ids = _random.choices(_IDS, k=_random.randint(1, 25))
    return (
        user_id,
        ranker,
        _entries(*((news_id, round(_random.random(), 1)) for news_id in news_ids)),
    )


RANKED_LISTS = [
    *(
        _random_ranked_list(f"U{i}", ranker)
        for i in range(20)
        for ranker in ("topical", "trending")
    ),
    (
        "undecided",
        "topical",
        _entries(("N2", 0.9), ("N4", 0.5), ("N4", -3.0), ("N3", None), (None, 0.2)),
    ),
    (
        "undecided",
        "Odd",
        [None, *_entries(("N3", float("nan")), ("N4", float("inf")), ("N3", 0.7))],
    ),
    ("tied", "topical", _entries(("copy3", 0.5), ("copy2", 0.5))),
    ("single", "silent", None),
    ("blank", "silent", []),
    ("stranger", "unjudged", _entries(("N1", 1.0))),
]

TABLES = {
    "behaviors": BEHAVIORS,
    "dev_behaviors": DEV_BEHAVIORS,
    "news": NEWS,
    "dev_news": DEV_NEWS,
    "behavior_lines": BEHAVIOR_LINES,
    "news_lines": NEWS_LINES,
    "entity_vec_lines": ENTITY_LINES,
    "relation_vec_lines": _with_line_numbers(["P1 1 2", "P2 3", "P1 5 6", "p1 0 0"]),
    "ranked_lists": RANKED_LISTS,
    "weight_configs": [
        ("Even", 1.0, 1.0, 1.0, 1.0),
        ("Even again", 3.0, 3.0, 3.0, 3.0),
        ("Factors only", 0.0, 0.0, 2.0, 0.0),
        ("Against text", -1.0, 3.0, 0.0, 0.0),
        ("Nothing", 0.0, 0.0, 0.0, 0.0),
        ("Endless", float("inf"), 1.0, 1.0, 1.0),
        ("Undefined", float("nan"), 1.0, 1.0, 1.0),
    ],
    "stop_words": [("The",), ("of",), ("and",)],
}

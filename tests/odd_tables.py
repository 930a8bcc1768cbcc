"""Small test tables of edge-case rows. All ids, texts and URLs are synthetic."""

import math
import random
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from gleanery.functions.sentiment import EMOTIONS

# The last two ids sort in opposite orders by code point and by UTF-16 code unit.
EDGE_CASE_IDS = [
    "",
    " a",
    "A",
    "a",
    "é",
    "10",
    "9",
    "007",
    'q\\"q',
    "c,d",
    ",\\",
    "x\r\ny",
    "～",
    "😀",
]
WORDS = [
    "good",
    "bad",
    "great",
    "dull",
    "calm",
    "the",
    "goal",
    "overweight",
    "no1",
    "zero",
    "rain",
]
START = datetime(2025, 3, 1, 22, 30, tzinfo=UTC)


def _table(rows: list[tuple], **columns: pa.DataType) -> pa.Table:
    return pa.Table.from_struct_array(pa.array(rows, pa.struct(columns)))


def _build_lines_table(files: dict[str, list[str]], file_column: str) -> pa.Table:
    rows = [
        (file, *line)
        for file, lines in files.items()
        for line in enumerate(lines, start=1)
    ]
    random.Random(0).shuffle(rows)
    return _table(
        rows, **{file_column: pa.string(), "line_no": pa.int64(), "line": pa.string()}
    )


def ratings() -> pa.Table:
    rng = random.Random(1)
    users = [*EDGE_CASE_IDS, *(f"u{n}" for n in range(40)), None]
    items = [*EDGE_CASE_IDS, *(f"i{n}" for n in range(5)), "agreed", None]
    rating_values = [1.0, 2.0, 3.0, 3.5, 4.0, 5.0] * 12 + [
        0.0,
        -1.0,
        10.0,
        None,
        math.nan,
        math.inf,
    ]
    rows = []
    for user in users:
        start_ts = rng.choice([1_650_000_000, 1_650_000_000, 1_710_000_000])
        timestamps = [
            *(str(start_ts + 86_400 * day) for day in range(9)),
            None,
            "noon",
            f"{start_ts}000",
        ]
        fixed_ratings = {
            "agreed": 0.1,
            **dict.fromkeys(["i2", "i3", "i4"], rng.choice([1.0, 5.0])),
        }
        for item in items:
            for _ in range(rng.choices([0, 1, 2, 4], [45, 48, 6, 1])[0]):
                rows.append(
                    (
                        user,
                        item,
                        fixed_ratings.get(item, rng.choice(rating_values)),
                        rng.choice(timestamps),
                    )
                )
    rows += [("repeater", item, 2.0, "") for item in ["i0"] * 11 + ["i1"]]
    rows += [
        (f"passer{n}", "rare" if n % 4 == 0 else "thin", 3.0, "1") for n in range(16)
    ]
    rows += [
        ("u0", "thin", 3.0, "1"),
        ("user", "item", None, "ts"),
        (None, None, None, None),
    ]
    string_type = pa.string()
    return _table(
        rows,
        user_id=string_type,
        item_id=string_type,
        rating=pa.float64(),
        ts=string_type,
    )


def rating_lines() -> pa.Table:
    rng = random.Random(2)
    malformed_lines = [
        *[
            "user,item,rating,ts",
            "",
            "   ",
            "u1,i1",
            "u1,i1,4,1,extra",
            "u1;i1;4;1",
            ",,,",
        ],
        *[
            ",i1,4,1",
            'u1,"",4,1',
            "u1,i1,five,1",
            "u1,i1,NaN,1",
            "u1,i1,1e999,1",
            "u1,i1,4d,1",
        ],
    ]
    edge_case_lines = [
        '"c,d","c,d", +4.5 ,"1750000000"',
        " u1 ,i1,.5,",
        "u2,i2,2e0,soon",
        "u3,i3,5.,\r",
    ]

    def generate_valid_line() -> str:
        user = rng.choice(
            [*(f"u{n}" for n in range(8)), "new0", "new1", "new2", "passer1"]
        )
        item = rng.choice([*(f"i{n}" for n in range(5)), "rare", "thin", "a", "A", "9"])
        return f"{user},{item},{rng.randint(1, 5)},{rng.choice([1650000000, 1750000000, 'x'])}"

    files = {
        name: [
            *rng.sample(malformed_lines, 8),
            *edge_case_lines,
            *(generate_valid_line() for _ in range(60)),
        ]
        for name in ["day 10.csv", "day 9+.csv", "jour é.csv"]
    }
    return _build_lines_table(files, "file_name")


def posts() -> pa.Table:
    rng = random.Random(3)
    hashtags = [
        *(f"#{emotion}" for emotion in EMOTIONS[:5]),
        "#Match",
        "#rain",
        "#joy!",
        "#",
    ]
    noise_tokens = [
        "GOOD",
        "good!",
        "@fan",
        "http://example.com",
        "t.co/x",
        "",
        "a\tb",
        "x\ny",
        "é",
    ]
    coordinates = [
        (51.4, -0.09),
        (-0.5, 0.0001),
        (0.0, 0.0),
        (90.0, 180.0),
        (1e7, 5.0),
        (51.0, None),
    ]
    prefixes = ["Crystal Palace"] * 6 + [
        "velmora rovers",
        "RTX crystal palace",
        "rt",
        " RT",
    ]
    rows = []
    for post_id in range(160):
        tokens = rng.choices(WORDS * 3 + noise_tokens, k=6) + rng.sample(
            hashtags, rng.randint(0, 3)
        )
        text = " ".join([rng.choice(prefixes), *tokens])
        created_at = START + timedelta(seconds=rng.choice([rng.randrange(9_000), 300]))
        post = (
            post_id,
            text,
            rng.choice(["en"] * 12 + ["EN", None]),
            *rng.choice(coordinates),
        )
        received_at = created_at + timedelta(
            seconds=rng.choice([0.25, 3, 600, 600.000001, -5])
        )
        rows += [
            (*post, created_at if post_id % 17 else None, received_at)
        ] * rng.choice([1, 1, 1, 3])
        if post_id % 5 == 0:
            redelivered_at = received_at + timedelta(seconds=rng.choice([1, 90_000]))
            rows.append(
                (
                    post_id,
                    "crystal palace bad dull",
                    "en",
                    None,
                    None,
                    created_at,
                    redelivered_at,
                )
            )
    many_hashtags = " ".join(["#joy", "#rain", *(f"#tag{n}" for n in range(30))])
    edge_case_texts = [
        None,
        "",
        many_hashtags,
        many_hashtags,
        "#alone",
        'crystal palace "\\   good\r' * 300,
    ]
    rows += [
        (-n, text, "en", None, None, START, START)
        for n, text in enumerate(edge_case_texts, start=1)
    ]
    timestamp_type = pa.timestamp("us", "UTC")
    return _table(
        rng.sample(rows, len(rows)),
        post_id=pa.int64(),
        text=pa.string(),
        lang=pa.string(),
        latitude=pa.float64(),
        longitude=pa.float64(),
        created_at=timestamp_type,
        received_at=timestamp_type,
    )


def lexicon_lines() -> pa.Table:
    lexicons = {
        "emotion": [
            *[
                "term\temotion\tflag",
                "good\tjoy\t1",
                "good\tjoy\t1",
                "good\tpositive\t 1.0 ",
            ],
            *[
                "bad\tanger\t1",
                "bad\tjoy\t0",
                "no1\tfear\t0",
                "calm\ttrust\t1",
                "calm\tfear\t1",
            ],
            *[
                "\tjoy\t1",
                "dull\tsadness\t1\textra",
                "dull\tSadness\t1",
                "rain\tjoy\t2",
                "junk",
            ],
        ],
        "hashtag": [
            *[
                "joy\t#good\t0.9",
                "joy\tgreat\t0.1",
                "trust\tgreat\t0.2",
                "anger\tgreat\t0.3",
            ],
            *[
                "fear\tbad\t-0.5",
                "sadness\tdull\t2.5e-1",
                "joy\tgoal\t+1",
                "joy\tcalm\tn/a",
                "",
            ],
        ],
        "polarity": [
            *[
                "#go#od\t0.5\tx",
                "good\t0.75",
                "good\tNaN",
                "#\t1",
                "bad\t-1",
                "the\t1",
                "Great\t1",
            ],
            *["very good\t1", "zero\t0", "dull\t-0.1234567891"],
        ],
        "affect": [
            "term,a,b,weight",
            "overweight,,,-0.5",
            "goal,1,2,-.25",
            '"calm",0,0,1',
            "a,1",
        ],
        "other": ["good\t5"],
    }
    return _build_lines_table(lexicons, "lexicon")


def stopword_lines() -> pa.Table:
    return _build_lines_table(
        {"": ["the,a,,the", "", "Good, bad,rt"]}, "file"
    ).drop_columns("file")


def crawl_lines() -> pa.Table:
    def build_record(target_uri: str, *body: str) -> list[str]:
        return [
            "WARC/1.0",
            "Note: i feel headed",
            f"WARC-Target-URI: {target_uri}",
            "",
            *body,
        ]

    phrase_lines = [
        "I FEEL good, I feel good",
        "Hi feel bad! we feel calm",
        "i am i feel i feel ...",
    ]
    files = {
        "b/two words.wet": [
            "i feel early",
            *build_record(
                "http://Blog.Example:80/x", *phrase_lines * 12, "", "i feel #joy"
            ),
            *build_record(
                "https://blog.example?q",
                "WARC-Target-URI: http://fake.example",
                *phrase_lines,
            ),
        ],
        "a/[1]*.wet": [
            *build_record("no-scheme", "i feel lost", "a\x0bb\x0cc d\t10 9 ～ 😀"),
            *[
                "WARC/1.0",
                "",
                "WARC-Target-URI: http://late.example",
                "i feel nameless",
            ],
            *[
                "WARC/1.0",
                "WARC-Target-URI: http:///",
                "WARC-Target-URI: http://second.example",
            ],
            *["", "i feel hostless"],
            *build_record(
                "http://news.example#top", *["makes me dull i feel dull"] * 16
            ),
            *["WARC/1.0", "WARC-Target-URI: http://cut.example", "i feel cut"],
        ],
        "unlisted.wet": build_record("http://news.example", *["i feel good"] * 20),
    }
    return _build_lines_table(files, "path")


def crawl_manifest() -> pa.Table:
    paths = ["missing.wet", "a/[1]*.wet", "a/[1]*.wet", "b/two words.wet", "gone.wet"]
    return _table(
        list(zip([2, 3, 10, 11, 40], paths)), line_no=pa.int64(), path=pa.string()
    )


def review_lines() -> pa.Table:
    rng = random.Random(4)
    words = [*WORDS, "Famous", "films", "kindness", "s", "*s", "a_b", ".", "good film"]
    texts = [" ".join(rng.choices(words, k=rng.randint(1, 8))) for _ in range(150)]
    texts += [
        None,
        "",
        " \t",
        "good film",
        " good\t\nfilm ",
        "Good film",
        "good goal " * 500,
    ]
    labels = ["pos", "pos", "neg", "neg", "POS", None]
    rows = [(line_id, text, rng.choice(labels)) for line_id, text in enumerate(texts)]
    return _table(rows, line_id=pa.int64(), text=pa.string(), label=pa.string())


def tagged_sentences() -> pa.Table:
    sentences = [
        *[[("The", "DT"), ("good", "JJ"), ("films", "NNS"), ("end", "VB")]] * 3,
        *[[("the", "DT"), ("dull", "JJ"), ("film", "NN"), ("drags", "VBZ")]] * 3,
        *[None, [], [(None, "NN")], [("goals", None), None, (None, None), ("", "NN")]],
    ]
    token_type = pa.struct({"word": pa.string(), "tag": pa.string()})
    return _table(
        list(enumerate(sentences)), sentence_id=pa.int64(), tokens=pa.list_(token_type)
    )


def tag_rules() -> pa.Table:
    rules = {
        "the": "DT",
        "good": "JJ",
        "dull": "JJ",
        "*s": "NNS",
        "*ness": "NN",
        "*ous": "JJ",
    }
    return _table(list(rules.items()), pattern=pa.string(), tag=pa.string())


def matrix_rows() -> pa.Table:
    rows = [
        *[
            ("usage", 0, [1.0, 0.0, 2.0]),
            ("usage", 1, [-0.0, None, 2.0]),
            ("usage", 2, None),
        ],
        *[
            ("usage", 5, [math.nan, 3.0]),
            ("spend", 0, [0.5, 4.0]),
            ("spend", 1, [1.0, -4.0]),
        ],
        *[("spend", 3, [7.0]), ("spend", 5, [math.inf, 1e-9]), ("ragged", 0, [])],
    ]
    return _table(
        rows, label=pa.string(), row_idx=pa.int64(), cells=pa.list_(pa.float64())
    )


def documents() -> pa.Table:
    texts = [
        None,
        "",
        " \n",
        "One",
        "a a a A\tb\r\na,",
        "b\x0bb b b\x0cÉ é 10 9",
        "B b",
    ] * 2
    return _table(list(enumerate(texts)), doc_id=pa.int64(), text=pa.string())


TABLES = (
    *(
        ratings,
        rating_lines,
        posts,
        lexicon_lines,
        stopword_lines,
        crawl_manifest,
        crawl_lines,
    ),
    *(review_lines, tagged_sentences, tag_rules, matrix_rows, documents),
)


def write_all(output_dir: Path) -> None:
    """Write every table as ``<name>.parquet``."""
    for build_table in TABLES:
        pq.write_table(build_table(), output_dir / f"{build_table.__name__}.parquet")

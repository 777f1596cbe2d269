"""Small test tables covering edge cases. All posts, messages and corrupted files are synthetic."""

import gzip
import random
from codecs import BOM_UTF8
from collections.abc import Mapping
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from wordtide.settings import BROADCAST_BYTES, ROWS_PER_BLOCK
from wordtide.sources.tables import SCHEMAS

# Force small inputs through the large-scale code paths by using many blocks and disabling broadcast joins.
LARGE_SCALE_CONF = {
    ROWS_PER_BLOCK.key: 150,
    BROADCAST_BYTES.key: -1,
    "spark.sql.autoBroadcastJoinThreshold": -1,
}

START = datetime(2024, 2, 27, 22, tzinfo=UTC)
MICROSECOND, MINUTE, HOUR, DAY = (
    timedelta(**{unit: 1}) for unit in ("microseconds", "minutes", "hours", "days")
)

ARROW_TYPES = {
    "BIGINT": pa.int64(),
    "STRING": pa.string(),
    "BINARY": pa.binary(),
    "BOOLEAN": pa.bool_(),
    "TIMESTAMP": pa.timestamp("us", "UTC"),
}


def distinct_words(count: int) -> str:
    return " ".join(f"w{index}" for index in range(count))


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\x0b\x0c\r\n",
    "d\x0be\x0cf\x1cg\xa0h",
    "\xa0",
    "A a a. a, a a a",
    "caf\xe9 cafe\u0301 \ufb01n \uff21\uff22 \u3000 \u2028 \x85",
    "\U0001f600 \uffff \ufeffmarked \ufffd \x00",
    "null 007 %s \"quoted\" back\\slash 'The' (THE) ...",
    "# ## @ @@ a#b http:// https://x http://y #tag, #Tag",
    "two\nlines\r\nor three",
    distinct_words(840) + " w0",
    distinct_words(841),
]

EDGE_CASE_FILES = {
    "top.txt": b"no final line end",
    "a/crlf.txt": b"a b\r\n\r\nc\rd\n",
    "a/blank.txt": b"\n \t\n",
    "a/empty.txt": b"",
    "a/deep/er/same.txt": b"a b\r\n\r\nc\rd\n",
    "a-b/bom.txt": BOM_UTF8 + b"first line\nsecond line here\n",
    "a-b/only-bom.txt": BOM_UTF8,
    "a-b/two-boms.txt": BOM_UTF8 * 2 + b"x\n",
    "a.b/packed.txt.gz": gzip.compress(BOM_UTF8 + b"one\r")
    + gzip.compress(b"\ntwo words\n"),
    "a.b/empty.txt.gz": gzip.compress(b""),
    "B/stray.txt": b"fine\nbad \xff \xe2\x82 \xed\xa0\x80\n\xf0\x9f",
    "B/unicode.txt": "\n".join(EDGE_CASE_TEXTS[3:10]).encode(),
    "blank/only.txt": b"\r\n\r\n",
    "limits/fits.txt": distinct_words(840).encode(),
    "limits/long.txt": f"short\n\n{distinct_words(841)}\n".encode(),
    "limits/long-then-accent.txt": f"{distinct_words(900)}\n\xe9\n".encode(),
    "nothing/empty.txt": b"",
    "plain/b.bz2": b"not packed\nat all",
    "plain/b.bz2.txt": b"sorts after its neighbour",
    "plain/b.deflate": b"nor this",
    "plain/b.gzip": b"nor that",
    "plain/b.zst": b"plain too\n",
}


def post(post_id: int, text: str | None, **columns: object) -> dict:
    """Build a post row. ``posted_at`` and ``received_at`` default to ``post_id % 1_000_000`` seconds after START."""
    timestamp = START + timedelta(seconds=post_id % 1_000_000)
    defaults = {
        "user_id": 1,
        "reply_to_id": None,
        "lang": "en",
        "posted_at": timestamp,
        "received_at": timestamp,
    }
    return {"post_id": post_id, "post_text": text} | defaults | columns


def create_arrow_table(name: str, rows: list[dict]) -> pa.Table:
    columns = (column.split() for column in SCHEMAS[name].split(", "))
    return pa.Table.from_pylist(
        rows,
        pa.schema([(column, ARROW_TYPES[sql_type]) for column, sql_type in columns]),
    )


def write_tables(folder: Path, **rows_by_table: list[dict]) -> str:
    """Write every table to ``folder`` as Parquet, using an empty table where no rows are provided."""
    for name in SCHEMAS:
        pq.write_table(
            create_arrow_table(name, rows_by_table.get(name, [])),
            folder / f"{name}.parquet",
        )
    return str(folder)


def write_files(folder: Path, files: Mapping[str, bytes]) -> str:
    folder.mkdir(parents=True, exist_ok=True)
    for path, content in files.items():
        (folder / path).parent.mkdir(parents=True, exist_ok=True)
        (folder / path).write_bytes(content)
    return str(folder)


def read_rows(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def odd_tables() -> dict[str, list[dict]]:
    """Return tables with nulls, ties, duplicates, boundary values and skewed keys that cover a third of the rows."""
    rng = random.Random(7)
    posts = _generate_edge_case_posts(rng)
    duplicates = rng.sample(posts, 30) + [posts[40]] * 200
    files = EDGE_CASE_FILES | {
        f"many/{part}.txt": _lines(rng, 220).encode() for part in range(3)
    }
    terms = ["the", "the", "The", " the", "never-posted", "#t1", "a", "a b", ""]
    bounds = [None, None, START, START + 3 * HOUR, START + 2 * DAY]
    return {
        "posts": rng.sample(posts + duplicates, len(posts + duplicates)),
        "post_files": [
            {
                "file_path": path,
                "file_bytes": content,
                "landed_at": START + rng.randrange(5) * MICROSECOND,
            }
            for path, content in files.items()
        ],
        "post_words": [
            {
                "id": rng.choice([7, rng.randrange(-50, 900)]),
                "word": rng.choice([_random_word(rng), "", "a b", "\xe9"]),
            }
            for _ in range(900)
        ],
        "post_changes": _generate_edge_case_changes(
            rng, [row["post_id"] for row in posts[:60]] + [123]
        ),
        "post_authors": [
            {
                "user_id": user_id,
                "handle": rng.choice([None, "same"]),
                "is_automated": rng.choice([None, True, False]),
            }
            for user_id in range(3, 40)
        ],
        "tracked_terms": [
            {
                "term_id": term_id,
                "term": term,
                "active_from": rng.choice(bounds),
                "active_until": rng.choice(bounds),
            }
            for term_id, term in enumerate(terms * 3)
        ],
        "stop_words": [
            {"word": word, "lang": lang}
            for word, lang in [
                ("The", "en"),
                ("the", "en"),
                ("the", "en"),
                ("A", None),
                (None, "en"),
                ("v1", ""),
            ]
        ],
        "documents": [
            {"doc_id": 50 - 3 * index, "text": text}
            for index, text in enumerate(
                [*EDGE_CASE_TEXTS, "\n", "a\n\n", "a\r\n", "\r\r\nb", _lines(rng, 300)]
            )
        ],
        "conversations": [
            {
                "conv_id": rng.choice([1, rng.randrange(20)]),
                "turn": rng.choice([None, 3, rng.randrange(-2, 30)]),
            }
            | {
                "text": rng.choice(
                    [None, " ", "same turn", _random_text(rng), _random_text(rng)]
                )
            }
            for _ in range(400)
        ],
    }


def _generate_edge_case_posts(rng: random.Random) -> list[dict]:
    ids = [-(2**63), 2**63 - 1, *rng.sample(range(-(10**15), 10**15), 358)]
    texts = EDGE_CASE_TEXTS + [
        rng.choice([_random_text(rng)] * 9 + [None])
        for _ in ids[len(EDGE_CASE_TEXTS) :]
    ]
    delays = [
        sign * gap + offset * MICROSECOND
        for gap in (HOUR, DAY)
        for sign in (1, -1)
        for offset in (-1, 0, 1)
    ]
    reply_chain = dict(zip(sorted(ids)[101:200], sorted(ids)[100:199], strict=True))
    posts = []
    for post_id, text in zip(ids, texts, strict=True):
        received_at = (
            START
            + rng.choice([0, rng.randrange(48), rng.randrange(200), 600]) * 15 * MINUTE
        )
        delay = rng.choice(
            [timedelta(0), rng.choice(delays), rng.randrange(10**9) * MICROSECOND]
        )
        columns = {
            "user_id": rng.choice([None, 1, 1, *rng.sample(range(2, 30), 3)]),
            "reply_to_id": reply_chain.get(
                post_id, rng.choice([None, ids[0], post_id, 5, rng.choice(ids)])
            ),
            "lang": rng.choice(["en", "en", "en", "EN", "", None, "fr"]),
            "posted_at": rng.choice(
                [received_at - delay] * 20
                + [None, datetime(1969, 12, 31, 23, tzinfo=UTC)]
            ),
        }
        posts.append(post(post_id, text, received_at=received_at, **columns))
    rare_language_posts = [
        post(1, "alone", lang="xx"),
        post(2, "all count once", lang="yy"),
    ]
    extreme_timestamp_posts = [
        post(year, "a", posted_at=datetime(year, 1, 2, tzinfo=UTC))
        for year in (1601, 9999)
    ]
    return posts + rare_language_posts + extreme_timestamp_posts


def _generate_edge_case_changes(rng: random.Random, post_ids: list[int]) -> list[dict]:
    changes = [
        {
            "change_id": change_id,
            "post_id": rng.choice([post_ids[20], *rng.sample(post_ids, 2)]),
            "change_kind": rng.choice(["edit"] * 9 + ["delete", "withhold", "Delete"]),
            "changed_at": START + rng.randrange(3) * MINUTE,
            "new_text": rng.choice(
                [None, " ", f"{_random_text(rng)} edit{change_id}", _random_text(rng)]
            ),
        }
        for change_id in range(200)
    ]
    return changes + changes[::7]


def _random_word(rng: random.Random) -> str:
    return rng.choice(
        [
            "the",
            f"v{rng.randrange(8)}",
            f"{rng.choice('xxx#@')}t{int(rng.expovariate(0.05))}",
        ]
    )


def _random_text(rng: random.Random) -> str:
    return " ".join(_random_word(rng) for _ in range(rng.randrange(1, 16)))


def _lines(rng: random.Random, count: int) -> str:
    return "".join(
        rng.choice([_random_text(rng)] * 5 + [""]) + rng.choice(["\n", "\r\n", "\r"])
        for _ in range(count)
    )

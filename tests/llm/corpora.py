"""Small test corpora. All texts, clean or corrupted, are synthetic."""

import random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.functions import create_map, lit

SYLLABLES = {
    "en": "th er on an re he in ed nd ha".split(),
    "de": "sch ung keit ver ge be pf tz ä ü".split(),
    "es": "ción ado que mente ñ ll os as ra í".split(),
}
INSULTS = ("dimwit", "numbskull", "blockhead")

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f ",
    "one",
    "Two WORDS",
    "ÉCOLE école   a b \x1c \x85 nul\x00byte 😀 漢字",
    "a b c a b c a b c\nsame line\nsame line\n\n\nsame line \n",
    "x" * 3_000,
]

SCHEMAS = {
    "documents": dict(
        doc_id=pa.int64(), text=pa.string(), lang=pa.string(), source=pa.string()
    ),
    "labels": dict(doc_id=pa.int64(), quality=pa.int32(), toxic=pa.int32()),
    "benchmark": dict(item_id=pa.int64(), text=pa.string()),
    "pages": dict(page_id=pa.int64(), url=pa.string(), html=pa.string()),
}

# Column names that collide with the operators' internal columns or need special quoting.
CONFLICTING_COLUMNS = (
    "row key fields fingerprint leads digest scan own luck content block rank segment copy "
    "number pattern new language _lane _place label a.b"
).split()


def prose(seed, words=120, lang="en"):
    """Generate sentences of synthetic words."""
    rng = random.Random(f"{seed} {lang}")
    random_words = [
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4))) for _ in range(words)
    ]
    return " ".join(word + "." if rng.random() < 0.1 else word for word in random_words)


def junk(seed, words=120):
    """Generate low-quality text with all caps, symbol noise or repetition."""
    clean_words = prose(seed, words).split()
    corrupted_variants = [
        [word.upper() + "!!" for word in clean_words],
        [word + "###" for word in clean_words],
        [word for word in clean_words[:4] for _ in range(words // 4)],
    ]
    return " ".join(corrupted_variants[seed % 3])


def make_documents(spark, texts):
    """Create a DataFrame of ``texts`` with sequential ``doc_id`` values starting at 0."""
    return table(spark, enumerate(texts), doc_id=pa.int64(), text=pa.string())


def table(spark, rows, **columns):
    """Create a DataFrame from tuples with the given Arrow column types."""
    return spark.createDataFrame(_to_arrow(rows, columns)).coalesce(2)


def with_conflicting_columns(df):
    """Add each column in ``CONFLICTING_COLUMNS``, plus a map column that Spark cannot hash."""
    extra_columns = [lit(f"my {name}").alias(name) for name in CONFLICTING_COLUMNS]
    return df.select("*", *extra_columns, create_map(lit("k"), lit(1)).alias("tags"))


def write_corpus(output_dir, **rows_by_table):
    """Write the four corpus tables, empty by default, and return the directory path."""
    for name, columns in SCHEMAS.items():
        pq.write_table(
            _to_arrow(rows_by_table.get(name, []), columns),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)


def make_synthetic_corpus():
    """Build corpus tables with known cases. The hundreds digit of ``doc_id`` encodes the category.

    0 and 1: clean, 2: low quality, 3: exact duplicate, 4: near duplicate, 5: contaminated,
    6: toxic, 7: edge case.
    """
    langs = ["en"] * 4 + ["de", "es"]
    items = [(i, prose(f"item {i}", 30)) for i in range(12)] + [
        (12, "Tiny, item!"),
        (13, None),
    ]
    docs = [(i, prose(i, 60 + i, langs[i % 6]), langs[i % 6]) for i in range(198)]
    docs += [(198, prose("long", 30_000), "en"), (199, prose("no language"), None)]
    docs += [(200 + i, junk(i, 60 + 4 * i), "en") for i in range(60)]
    docs += [(300 + i, *docs[i % 3][1:]) for i in range(20)]
    docs += [(400, docs[198][1] + " postscript", "en")]
    docs += [(401, docs[7][1].replace(" ", "  ", 3), "en")]
    docs += [
        (500 + i, f"{prose(-i - 1)} {items[i][1]} {items[11][1]}", "en")
        for i in range(6)
    ]
    docs += [
        (600 + i, f"{prose(f'rude {i}')} {INSULTS[i % 3]}!", "en") for i in range(45)
    ]
    docs += [
        (700 + i, text, None)
        for i, text in enumerate([*EDGE_CASE_TEXTS, "a TINY item"])
    ]
    labels = [(i, int(i // 100 != 2), int(i // 100 == 6)) for i, *_ in docs if i < 700]
    htmls = [
        None,
        "",
        "<p>small</p>",
        "<p>small</p>",
        "é" * 50,
        "é" * 50,
        "x" * 99,
        "x" * 99,
    ]
    htmls += [f"<html>{prose(i % 7)}</html>" for i in range(20)]
    return dict(
        documents=[(*doc, f"src{doc[0] % 3}" if doc[0] % 11 else None) for doc in docs],
        labels=[*labels, (701, None, None)],
        benchmark=items,
        pages=[
            (99 - i, f"http://example.org/{i}" if i else None, h)
            for i, h in enumerate(htmls)
        ],
    )


def _to_arrow(rows, columns):
    return pa.Table.from_pylist(
        [dict(zip(columns, row)) for row in rows], pa.schema(columns)
    )

"""Helpers for building small test corpora. All texts here are synthetic, including the edge cases."""

import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tests.support import get_data_dir, create_df

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r",
    "one",
    "ONE",
    "Ñandú İstanbul STRASSE ǅ K",
    "ñandú i̇stanbul strasse ǆ k",
    "no break line\x85next\x1cfile 　wide",
    "nul\x00byte and a 😀 face, it's   spaced  \n\n\nout ",
    "<|endoftext|> stays ordinary text",
    "日本語のテキストには空白がありません。",
    "a trailing run  ",
    "x" * 5_000,
]
SYLLABLES = {
    "en": "th er on an ing sh wh ea",
    "de": "sch ein ung keit ach ü ß pf",
    "es": "ción ñ rr os ue ado ll í",
}


def generate_text(seed, n_words, language="en"):
    rng = random.Random(seed)
    syllables = SYLLABLES[language].split()
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(2, 5))) for _ in range(n_words)
    )


def documents(spark, texts):
    """Create a documents DataFrame from an {id: text} dict, or an (id, text) list that may have duplicate or null ids."""
    return create_df(
        spark,
        "doc_id long, text string",
        list(texts.items()) if isinstance(texts, dict) else texts,
    )


def with_conflicting_columns(df, *column_names):
    """Add columns whose names collide with an operator's internal columns."""
    return df.selectExpr(
        "*", *(f"'mine' AS `{name}`" for name in ("text_hash", "a.b", *column_names))
    )


def sample(table, scale="sf0.01"):
    return pq.read_table(f"{get_data_dir(scale)}/{table}.parquet").to_pylist()


def write_corpus(folder: Path, **tables):
    """Write tables (lists of dicts) to Parquet using the sample data's schemas. Omitted tables are written empty."""
    for name in ("documents", "labels", "benchmark", "pages", "embeddings"):
        schema = pq.read_schema(f"{get_data_dir('sf0.001')}/{name}.parquet")
        pq.write_table(
            pa.Table.from_pylist(tables.get(name, []), schema),
            folder / f"{name}.parquet",
        )
    return str(folder)

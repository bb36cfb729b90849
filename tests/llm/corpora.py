"""Helpers for building small test corpora. All texts in these tests are synthetic."""

import random
import re

from pyspark.sql.functions import lit

from tests.support import make_df

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
# Names that the operators use for internal columns and lambda variables, plus names that need quoting.
CONFLICTING_COLUMNS = (
    *"key _key _key_0 _salt _serial _slice _copies _prediction _removed_places size copy node bucket host line".split(),
    *"lines place position start end span hit found value totals tokens i weight rate own norm block query".split(),
    "a.b",
    "odd `name`",
)


def random_text(seed, num_words, alphabet="abcdefghijklmnopqrstuvwxyz"):
    """Generate seeded random text in which words rarely repeat."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(3, 8))) for _ in range(num_words)
    )


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def make_documents(spark, *rows):
    """Build a DataFrame with one document per text or dict of column values. Ids default to the 0-based row index."""
    overrides = (row if isinstance(row, dict) else {"text": row} for row in rows)
    records = [
        {"doc_id": n, "lang": "en", "source": "s"} | row
        for n, row in enumerate(overrides)
    ]
    return make_df(spark, records, DOCUMENTS_SCHEMA)


def with_conflicting_columns(df, *extra_columns):
    return df.withColumns(
        {name: lit("mine") for name in (*CONFLICTING_COLUMNS, *extra_columns)}
    )


def preserves_conflicting_columns(rows):
    return bool(rows) and all(
        row[name] == "mine" for row in rows for name in CONFLICTING_COLUMNS
    )


def write_data_dir(output_dir, df, table_name="documents"):
    df.write.parquet(f"{output_dir}/{table_name}.parquet")
    return str(output_dir)

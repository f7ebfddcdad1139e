"""Small test corpora. All texts are synthetic."""

from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

DOCUMENTS_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)
LABELS_SCHEMA = pa.schema(
    {"doc_id": pa.int64(), "quality": pa.int32(), "toxic": pa.int32()}
)

# Texts on which tokenizers tend to disagree.
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n",
    "it's we'll they'RE I'd 'r 'l ''s 'v",
    "x'r",
    "a  b \n c\t\td\N{NO-BREAK SPACE}\N{NO-BREAK SPACE}e\N{IDEOGRAPHIC SPACE} f \x1c\x85\r\n  ",
    "naïve café ½ ² ١٢٣ 12345678901234567890 e\N{COMBINING ACUTE ACCENT}",
    "日本語のテキスト、そして😀👩‍👩‍👧 \U00010d50\U0001e5d0\U000323b0 \0\0",
    "<|endoftext|>",
    "a  <|endoftext|>'s <|endoftext|><|endoftext|>\n<|endoftext",
    "|>",
    "b" + "a" * 5001,
    "=" * 777 + " " * 300 + "th" * 400 + "0" * 333,
    "".join(Random(0).choices("etaoinshr", k=700)),
]


def generate_random_texts(count: int = 1500) -> list[str]:
    """Generate short random texts from the character classes in the tokenizer's split pattern."""
    rng = Random(1)
    fragments = [
        *"'''   \n\tstmdrvelaA1.!é\N{EM SPACE}语😀",
        "the",
        "ing",
        "<|endoftext|>",
    ]
    return ["".join(rng.choices(fragments, k=rng.randrange(12))) for _ in range(count)]


def generate_prose(rng: Random, num_words: int) -> str:
    """Generate sentences of synthetic words."""

    def generate_word() -> str:
        syllables = [rng.choice("bdgklmnprst") + rng.choice("aeiou") for _ in range(2)]
        return rng.choice(["the", "of", "in", *["".join(syllables)] * 6])

    return " ".join(generate_word() + "." * (i % 9 == 8) for i in range(num_words))


def build_document_table(rows: list) -> pa.Table:
    """Build an Arrow table of documents from texts or row dicts. Default IDs start at 0."""
    row_dicts = (row if isinstance(row, dict) else {"text": row} for row in rows)
    records = [
        {
            "doc_id": doc_id,
            "source": "site",
            "n_chars": len(row.get("text") or ""),
            **row,
        }
        for doc_id, row in enumerate(row_dicts)
    ]
    return pa.Table.from_pylist(records, DOCUMENTS_SCHEMA)


def documents(spark: SparkSession, rows: list) -> DataFrame:
    """Build a multi-partition DataFrame of documents from texts or row dicts."""
    return spark.createDataFrame(build_document_table(rows)).repartition(3)


def labels(spark: SparkSession, rows: list[dict]) -> DataFrame:
    """Build a DataFrame of labels."""
    return spark.createDataFrame(pa.Table.from_pylist(rows, LABELS_SCHEMA))


def read_texts_by_id(data_dir: str) -> dict[int, str]:
    """Read document texts keyed by ID, replacing nulls with empty strings."""
    table = pq.read_table(f"{data_dir}/documents.parquet")
    return {row["doc_id"]: row["text"] or "" for row in table.to_pylist()}


def get_physical_plan(df: DataFrame) -> str:
    """Return the DataFrame's physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()

import pytest
from pyspark.sql import Row

# Texts made up for the tests: plain, shouted, empty, null, repeated and very long ones.
LONG = " ".join(f"w{i % 977}x{i % 31}" for i in range(30_000))
PASSAGE = " ".join(f"shared{i}" for i in range(60))
TEXTS = {
    1: "One two three four five six seven eight.",
    2: "ONE two three four five six seven eight.",
    3: "",
    4: None,
    5: "  \n\t ",
    6: "short text",
    7: "short text",
    8: LONG,
    9: f"first start of words {PASSAGE} and an end of its own",
    10: f"another opening here {PASSAGE} closing differently now",
    11: "don't  stop…  Été  漢字 \U0001f923 x\x1cy \x00 12345 <|endoftext|>",
    12: "one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen sixteen seventeen",
    13: "one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen sixteen seventeen end",
}


@pytest.fixture(scope="session")
def docs(spark):
    """Small documents with odd rows, and columns whose names the operators use themselves."""
    rows = [Row(doc_id=k, text=v, n_chars=len(v or ""), kept="x", component_id=None, digest="y", label=3) for k, v in TEXTS.items()]
    schema = "doc_id long, text string, n_chars long, kept string, component_id long, digest string, label int"
    return spark.createDataFrame(rows, schema)


@pytest.fixture(scope="session")
def no_docs(docs):
    return docs.limit(0)

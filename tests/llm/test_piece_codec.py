import hashlib

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from mirrorkit.llm import piece_codec

MODEL = piece_codec.read_model()
CODEC = piece_codec.PieceCodec(MODEL)
PARTS = st.sampled_from([" ", "  ", "▁", "\n", "the", "ing", "tion", "ß", "日本", "🙂", "</s>", "<0x0A>", "\x00", "é", "é", "aaaa", "0", "."])


@settings(max_examples=500, deadline=None)
@given(st.one_of(st.text(max_size=80), st.lists(PARTS, max_size=40).map("".join)))
def test_ids_equal_the_library_s(text):
    assert CODEC.encode(text).tolist() == CODEC.library.encode(text)


def test_long_words_and_whole_documents(spark, sf001):
    for text in ("a" * 20_000, "abc" * 5_000, " " * 3_000, "ünï" * 3_000 + " x"):
        assert CODEC.encode(text).tolist() == CODEC.library.encode(text)
    rows = spark.read.parquet(f"{sf001}/documents.parquet").select("text").limit(300)
    ids = rows.select("text", piece_codec.encode("text", MODEL).alias("ids"))
    for row in ids.select("*", piece_codec.decode("ids", MODEL).alias("back")).collect():
        expected = CODEC.library.encode(row.text)
        assert row.ids == expected and row.back == CODEC.library.decode(expected)


def test_null_and_empty_texts(spark):
    rows = spark.createDataFrame([(None,), ("",), ("a",)], "text string").select(piece_codec.encode("text", MODEL).alias("ids"))
    found = rows.select("ids", piece_codec.decode("ids", MODEL).alias("back"), F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256)).collect()
    assert [(r[0], r[1]) for r in found] == [([], ""), ([], ""), (CODEC.library.encode("a"), "a")]
    assert found[0][2] == hashlib.sha256(b"").hexdigest()

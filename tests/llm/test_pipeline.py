"""The whole way from documents to token ids on a small table with odd rows."""

import os

import corpus_pipeline
from spendhouse.llm import byte_bpe
from spendhouse.llm.queries import tokenizer_file


def test_all_stages_run_on_odd_rows(spark, tmp_path):
    # Texts are made up for the test: good ones, copies of one, near copies of another, and rejected ones.
    prose = lambda n: " ".join(f"word{n}of{i}" for i in range(150))
    good = [(i, prose(i)) for i in range(40)]
    copies = [(100 + i, prose(3) + " " * i) for i in range(10)]
    near = [(200 + i, prose(7) + f" ending{i}") for i in range(10)]
    odd = [(300, None), (301, ""), (302, "too short"), (303, "again and again " * 400), (None, prose(50)), (1, prose(1))]
    docs = [(i, text, "en", None if i == 5 else f"site{(i or 0) % 3}.org", len(text or "")) for i, text in good + copies + near + odd]
    spark.createDataFrame(docs, "doc_id bigint, text string, lang string, source string, n_chars bigint").write.parquet(
        os.path.join(tmp_path, "documents.parquet"))
    out = corpus_pipeline.run(spark, str(tmp_path))
    rows = out.collect()
    assert out.columns == ["doc_id", "lang", "source", "n_chars", "token_ids"]
    codec = byte_bpe.codec(tokenizer_file("byte_bpe_multi_50k.tiktoken"))
    texts = {codec.decode(row["token_ids"]).decode() for row in rows}
    assert texts and texts <= {text for _, text in good + copies + near + odd if text}
    # One text of the copies and one of the near copies at most, and nothing that the rules reject.
    assert sum(text.startswith(prose(3)) for text in texts) <= 1
    assert sum(text.startswith(prose(7)) for text in texts) <= 1
    assert not texts & {"too short", odd[3][1]}


def test_all_stages_run_on_an_empty_table(spark, tmp_path):
    spark.createDataFrame([], "doc_id bigint, text string, lang string, source string, n_chars bigint").write.parquet(
        os.path.join(tmp_path, "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0

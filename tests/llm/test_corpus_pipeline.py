"""The corpus pipeline on a small made-up corpus: each stage's decisions take effect."""

from __future__ import annotations

import os
import random

from tokenizers import Tokenizer

import corpus_pipeline


def made_up_corpus(folder, spark):
    """Clean prose, shouted junk, a near copy, a quoted benchmark passage and an invented address."""
    draw = random.Random(2)
    words = ["".join(draw.choice("aeioulnrst") for _ in range(draw.randrange(2, 9))) for _ in range(800)]

    def prose(count):
        return " ".join(draw.choice(words) for _ in range(count)) + "."

    texts = {i: prose(150) for i in range(60)}
    texts |= {i: " ".join(f"{w.upper()}!!" for w in prose(150).split()) for i in range(60, 90)}
    item = prose(40)
    texts[100], texts[101] = texts[3], texts[3]
    texts[102] = f"{prose(60)} {item} {prose(60)}"
    texts[103] = f"{prose(80)} me@made-up.example {prose(80)}"
    texts[104] = None
    docs = [(i, t, "en", "made-up", len(t or "")) for i, t in texts.items()]
    spark.createDataFrame(docs, "doc_id long, text string, lang string, source string, n_chars long") \
        .write.parquet(os.path.join(folder, "documents.parquet"))
    labels = [(i, int(i < 60), 0) for i in range(90)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int") \
        .write.parquet(os.path.join(folder, "labels.parquet"))
    spark.createDataFrame([(1, item)], "item_id int, text string") \
        .write.parquet(os.path.join(folder, "benchmark.parquet"))
    return texts


def test_stages_in_order(spark, tmp_path):
    texts = made_up_corpus(str(tmp_path), spark)
    docs = spark.read.parquet(str(tmp_path / "documents.parquet"))
    columns, kept = docs.columns, {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.written(stage(spark, docs, str(tmp_path)), "stage-test")
        assert docs.columns == columns
        kept[name] = {r.doc_id: r for r in docs.collect()}
    good = kept["quality classifier"]
    assert not set(range(60, 90)) & set(good) and set(range(60)) <= set(good)
    single = kept["near-duplicates"]
    assert 3 in single and not {100, 101} & set(single) and set(range(60)) <= set(single)
    assert set(single) - set(kept["benchmark decontamination"]) == {102}
    masked = kept["personal data"][103]
    assert masked.text == texts[103].replace("me@made-up.example", "[email]")
    assert masked.n_chars == len(masked.text)


def test_run_returns_tokens_of_what_is_left(spark, tmp_path):
    texts = made_up_corpus(str(tmp_path), spark)
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    found = {r.doc_id: r for r in corpus_pipeline.run(spark, str(tmp_path)).collect()}
    assert set(range(60)) <= set(found) and all(r.exact for r in found.values())
    assert found[5].token_ids == library.encode(texts[5], add_special_tokens=False).ids


def test_rows_are_judged_one_by_one(spark, tmp_path):
    """Ids that repeat or are missing, and columns named like those that operators make."""
    texts = made_up_corpus(str(tmp_path), spark)
    junk, leak, clean = texts[60], texts[102], texts[7]
    rows = [(1, junk), (1, clean), (1, clean), (None, leak), (None, texts[9]), (None, texts[9]), (5, "mail a@made-up.example now"),
            (5, "longer text with b@made-up.example in it"), (None, "ask c@made-up.example"), (8, None), (8, "")]
    docs = spark.createDataFrame([(i, t, "en", len(t or ""), "x", 0, "y") for i, t in rows],
                                 "doc_id long, text string, lang string, n_chars long, found_id string, row int, spans string")
    stages = dict(corpus_pipeline.STAGES)

    def after(stage, docs):
        kept = stages[stage](spark, docs, str(tmp_path))
        assert kept.columns == docs.columns
        return sorted(((r.doc_id, r.text) for r in kept.collect()), key=repr)

    # The model learns from the corpus, in which most ids have one text.
    corpus = spark.read.parquet(str(tmp_path / "documents.parquet"))
    extra = spark.createDataFrame([(60, clean), (61, junk), (None, junk), (None, leak)], "doc_id long, text string")
    good = after("quality classifier", corpus.unionByName(extra, allowMissingColumns=True))
    assert good.count((60, clean)) == 1 and good.count((None, leak)) == 1 and not {60, 61, None} & {
        i for i, text in good if text == junk}
    single = after("near-duplicates", docs)
    # Texts without words have equal fingerprints, like any others.
    assert single.count((1, clean)) == 1 and single.count((None, texts[9])) == 1 and (1, junk) in single
    assert sum(text in (None, "") for _, text in single) == 1
    assert after("benchmark decontamination", docs) == sorted([r for r in rows if r[1] != leak], key=repr)
    masked = after("personal data", docs)
    expected = [(i, t and t.replace("a@made-up.example", "[email]").replace("b@made-up.example", "[email]")
                 .replace("c@made-up.example", "[email]")) for i, t in rows]
    assert masked == sorted(expected, key=repr)

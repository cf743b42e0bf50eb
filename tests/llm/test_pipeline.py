"""The whole corpus pipeline on documents made up for the test: what each stage must drop, change and keep."""

import os

import numpy as np
from tokenizers import Tokenizer

import corpus_pipeline

RNG = np.random.default_rng(9)
WORDS = ["".join(RNG.choice(list("abcdeghinorstuw"), RNG.integers(2, 9))) for _ in range(800)]


def prose(n):
    return " ".join(RNG.choice(WORDS, n)) + "."


def test_pipeline(spark, scratch):
    folder = f"{scratch}/corpus"
    clean = {i: prose(60) for i in range(300)}
    toxic = {i: prose(60) + " nasty rude" for i in range(300, 380)}
    words = clean[5].split()
    odd = {
        400: " ".join(words[:59] + ["changed"]),  # nearly document 5
        401: clean[6],
        402: "the same line\n" * 40,
        403: "too short",
        404: None,
        405: f"{prose(30)} password = zq7xk9vw2mpl {prose(30)}",  # an invented password
    }
    texts = clean | toxic | odd
    spark.createDataFrame([(i, t, "en", "web", len(t or "")) for i, t in texts.items()], "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{folder}/documents.parquet")
    labels = [(i, 1, 0) for i in range(0, 300, 2)] + [(i, 1, 1) for i in range(300, 380, 2)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    pieces = corpus_pipeline.run(spark, folder).collect()
    tokens = {}
    for p in sorted(pieces, key=lambda p: (p.doc_id, p.start)):
        tokens.setdefault(p.doc_id, []).extend(np.frombuffer(bytes(p.ids), "<u4").tolist())
    assert tokens.keys() == clean.keys() | {405}
    whole = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    for i, ids in tokens.items():
        text = texts[i] if i != 405 else texts[i].replace("password = zq7xk9vw2mpl", "[assign]")
        assert ids == whole.encode(text, add_special_tokens=False).ids + [2]

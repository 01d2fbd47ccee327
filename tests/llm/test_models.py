import os

import numpy as np
from pyspark.sql import functions as F

from feewise.llm import jobs, language, quality, secrets
from feewise.llm.samples import held_out

# Made-up credentials.
KEY, HEX = "AKIA" + "ABCDEFGH12345678", "0123456789abcdef01234567"


def test_patterns_find_their_spans():
    text = f"é PassWord = 'hunter22' token: ab secret: token: abcdef1 {KEY} {HEX} API_KEY=\"{HEX}\""
    found = [(secrets.KINDS[k], text[a:b]) for a, k, b in secrets.pattern_spans(text)]
    assert found == [
        ("assign", "PassWord = 'hunter22"), ("access", KEY), ("hex", HEX), ("assign", f'API_KEY="{HEX}'), ("hex", HEX),
    ]
    assert secrets.pattern_spans("") == secrets.find_spans(None, secrets.train([], np.zeros(0))) == []


def test_the_network_adds_keys_and_keeps_pattern_spans():
    rng = np.random.default_rng(0)
    signs = np.array(list("ABCDEFGHabcdefgh0123456789"))
    keys = ["".join(rng.choice(signs, 32)) for _ in range(400)]
    plain = [f"some-ordinary-words-{i}" for i in range(400)]
    views = [secrets.views(f"see {x} here", 4, 4 + len(x))[0] for x in keys + plain]
    net = secrets.train(views, np.repeat([1, 0], 400))
    text = f"use {keys[0][::-1]} or some-ordinary-words-777 and {HEX}"
    assert [(text[a:b], k) for a, k, b in secrets.find_spans(text, net)] == [(keys[0][::-1], 3), (HEX, 2)]


def test_held_out_documents_are_ranked_and_identified(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    scores = jobs.document_quality(spark, folder)
    labels = spark.read.parquet(f"{folder}/labels.parquet").select("doc_id", "quality")
    held = scores.join(labels, "doc_id").filter("held_out and quality is not null")
    assert held.agg(F.avg((F.col("predicted") == F.col("quality")).cast("int"))).first()[0] > 0.95
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "lang")
    found = jobs.document_languages(spark, folder).join(docs, "doc_id").filter("held_out")
    assert found.agg(F.avg((F.col("lang_pred") == F.col("lang")).cast("int"))).first()[0] > 0.97


def test_models_without_examples_still_answer(spark, documents):
    rows = documents([None, "", "12 !", "word", "中文"])
    model = language.fit(np.concatenate(list(language.gram_counts(["the word", "das Wort"]))), ["en", "de"], clusters=1)
    got = [tuple(r) for r in rows.select(language.detect_language("text", model).alias("d")).select("d.*").collect()]
    assert got[:3] == [("und", 0.0)] * 3 and {g[0] for g in got[3:]} <= {"en", "de"}
    assert language.fit(np.zeros((0, 0)), []).predict(["word"])["language"].tolist() == ["und"]
    empty = quality.fit(np.zeros((0, 0)), np.zeros(0))
    assert all(0 <= r[0] <= 1 for r in rows.select(quality.quality_score("text", empty)).collect())


def test_short_and_empty_texts_are_counted_in_small_blocks():
    texts = ["a word"] * 3000 + [None, ""] + ["b" * 300_000]
    blocks = list(language.gram_counts(texts))
    assert max(map(len, blocks)) <= language.RUN_TEXTS and sum(map(len, blocks)) == len(texts)
    assert len(quality.measures(texts)) == len(texts)


def test_tables_without_rows_or_labels(spark, documents):
    docs, few = documents([]), documents(["one text", None])
    labels = spark.createDataFrame([], "doc_id bigint, quality int")
    for table in (docs, few):
        score = quality.quality_score("text", quality.learn(table, labels))
        assert table.select(score).count() == table.count()
        spans = secrets.secret_spans("text", secrets.learn(table))
        assert table.select(spans).count() == table.count()
    assert docs.select(language.detect_language("text", language.learn(docs))).collect() == []


def test_quality_is_learned_from_every_labelled_document(spark, documents):
    # Made-up texts, many good ones and few bad ones.
    docs = documents([f"A plain text, number {i}." for i in range(7000)] + [f"BUY {i} NOW !!! $$$" for i in range(500)])
    labels = docs.select("doc_id", (F.col("doc_id") < 7000).cast("int").alias("quality"))
    model = quality.learn(docs, labels)
    known = docs.filter(~held_out("doc_id")).toPandas()
    assert np.allclose(model.mean, quality.measures(known["text"]).mean(0), atol=1e-6)
    assert ((model.score(known["text"]) >= quality.ACCEPTED) == (known["doc_id"] < 7000)).all()


def test_each_labelled_document_is_in_a_pair(spark):
    known = spark.range(40).selectExpr("id as doc_id", "int(id < 7) as good")
    pairs = quality._pairs(known, 33, 7).toPandas()
    assert len(pairs) == 33 and set(pairs["good_id"]) == set(range(7)) and set(pairs["bad_id"]) == set(range(7, 40))


def test_the_network_finds_secrets_of_a_form_it_never_saw(prose):
    texts = [prose(i, 60) for i in range(1500)]
    for left_out in ("service", "dashed", "capitals"):
        forms = [form for name, form in secrets.SECRET_FORMS.items() if name != left_out]
        seen = [e for t in texts for e in secrets.examples(t, forms)]
        net = secrets.train([v for v, _ in seen], np.array([k == secrets.SECRET for _, k in seen]))
        rng = np.random.default_rng(1)
        new = [secrets.made_up(secrets.SECRET_FORMS[left_out], rng) for _ in range(300)]
        plain = [secrets.made_up(form, rng) for form in secrets.HARMLESS_FORMS.values() for _ in range(50)]
        hits = [[bool(secrets.find_spans(f"{prose(i, 9)} {x} {prose(-i, 9)}", net)) for i, x in enumerate(group)] for group in (new, plain)]
        assert np.mean(hits[0]) >= 0.9 and np.mean(hits[1]) <= 0.02, left_out


def test_candidates_keep_clear_of_known_spans():
    text = "abcdefgh1234 " * 50
    runs = secrets.candidates(text, [])
    known = sorted((a, k % 3, b) for k, (a, b) in enumerate(runs) if k % 2) + [(640, 0, 641)]
    assert secrets.candidates(text, known) == [(a, b) for a, b in runs if not any(s < b and a < e for s, _, e in known)]

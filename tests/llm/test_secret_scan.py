from __future__ import annotations

import hashlib
import itertools
import os
import random
import re

import numpy as np

from kwhflow.llm.crf import Crf
from kwhflow.llm.secret_scan import SECRET, learn_secrets, secret_report, training_sequences
from tests.conftest import data_dir


def expected_base(text: str) -> list[str]:
    assign = r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    found = [(m.start(), 0, m.end(), "assign") for m in re.finditer(assign, text) if len(m[2]) >= 6]
    found += [(m.start(), 1, m.end(), "access") for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
    found += [(m.start(), 2, m.end(), "hex") for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]
    return [f"{kind}:{start}:{end}" for start, _, end, kind in sorted(found)]


# Credentials made up for these tests.
PARTS = ["password", "PassWD", "é", "token", " = ", ": ", "'", '"', "abc123", "hunter2hunter2", "AKIA" + "Q7" * 9, "AKIA123", "😀",
         "0123456789abcdef" * 2, "api_key=", "apikey", " ", "\n", "the", "xyz", "=", "-"]


def test_pattern_spans_and_model_spans(spark):
    documents = spark.read.parquet(os.path.join(data_dir("sf0.01"), "documents.parquet"))
    model = learn_secrets(documents)
    rng = random.Random(6)
    texts = ["".join(rng.choice(PARTS) for _ in range(rng.randint(1, 30))) for _ in range(300)] + [None, "", "x" * 500_000]
    frame = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)] + [(0, texts[0], "x")],
                                  "doc_id long, text string, spans string")
    got = secret_report(frame, model).collect()
    assert len(got) == len(texts) + 1
    for row in got:
        base = expected_base(texts[row.doc_id] or "")
        assert [s for s in row.spans.split(",") if s and not s.startswith("secret")] == base
        assert row.base_sha256 == hashlib.sha256(",".join(base).encode()).hexdigest()
        assert [row.n_assign, row.n_access, row.n_hex] == [sum(s.startswith(k) for s in base) for k in ("assign", "access", "hex")]
    extra = secret_report(documents, model).where("spans like '%secret:%'").count()
    assert extra < 0.02 * documents.count()
    hidden = spark.createDataFrame([(1, 'The erre token = {"Zk3v9QpL7xT2mW8sR4nB6yHd0uCf5aJg1eKi"} and the of on')], "doc_id long, text string")
    assert "secret:" in secret_report(hidden, model).first().spans
    assert secret_report(frame.limit(0), learn_secrets(frame.limit(0))).count() == 0


def test_rare_secrets_are_learned_and_long_lists_are_drawn_from(spark):
    # Texts and credentials made up for this test.
    digest = lambda i: hashlib.sha256(str(i).encode()).hexdigest()
    plain = spark.range(100_000).selectExpr("id doc_id", "concat('The of on and erre line ', id, ' is a plain text') text")
    rare = [(-i, f'The erre token = "{digest(i)[:30].upper()}xY" and the of on') for i in range(1, 7)]
    model = learn_secrets(plain.union(spark.createDataFrame(rare, plain.schema)))
    hidden = [(1, 'The erre token = {"Zk3v9QpL7xT2mW8sR4nB6yHd0uCf5aJg1eKi"} and the of on')]
    assert "secret:" in secret_report(spark.createDataFrame(hidden, plain.schema), model).first().spans
    assert secret_report(plain.limit(2000), model).where("spans != ''").count() == 0

    checksums = "\n".join(f"{digest(i)}  file{i}" for i in range(20_000)).encode()
    assert 300 < sum(1 for _ in training_sequences(checksums, {2: 500 / 20_000})) < 700


def test_decoding_equals_all_label_sequences():
    rng = np.random.default_rng(1)
    for _ in range(60):
        crf = Crf(np.zeros((1, 3)), rng.normal(size=(3, 3)))
        scores = rng.normal(size=(7, 3)) * 3
        scores[rng.random(7) < 0.4, 2] += 12

        def total(labels):
            return scores[range(7), labels].sum() + sum(crf.moves[a, b] for a, b in zip(labels, labels[1:]))

        assert crf.decode(scores).tolist() == list(max(itertools.product(range(3), repeat=7), key=total))


def test_added_secrets_are_whole_words_without_quotes():
    # Made-up credentials.
    found = {word: SECRET.match(word)[1] for word in (
        b"Tr0ub4dor&3", b'"hunter2",', b"client_key:9fKq7vL2", b'{"key":"p@$$w0rd!"}', b"YWJj==", b"';")}
    assert list(found.values()) == [b"Tr0ub4dor&3", b"hunter2", b"9fKq7vL2", b"p@$$w0rd!", b"YWJj==", b""]

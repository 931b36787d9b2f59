"""License phrases and contained notices against plain Python."""

import random
import re

from visterm.llm.licenses import CONTAINMENT, NOTICES, PHRASES, find_licenses


def words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def expected(text):
    own = words(text)
    starts, labels = [], set()
    for phrase, label in PHRASES.items():
        parts = phrase.split()
        here = [i for i in range(len(own)) if own[i : i + len(parts)] == parts]
        starts += here
        labels |= {label} if here else set()
    scores = {}
    for label, notice in NOTICES.items():
        tokens = set(words(notice))
        part = max(len(tokens & set(words(p))) / len(tokens) for p in re.split(r"\n\s*\n", text or ""))
        if part >= CONTAINMENT:
            scores[label] = part
    score = 1.0 if starts else max(scores.values(), default=0.0)
    return len(own), sorted(starts), sorted(labels), sorted(labels | set(scores)), round(score, 9)


def test_phrases_and_notices(spark):
    rng = random.Random(4)
    filler = ["é", "the", "of", "license", "License,", "MIT", "general", "Public", "GNU", "apache", "Kelvin", "x-y", "2.0", "\n", "\n\n", "\n \n"]
    rows = [(0, None), (1, ""), (2, "mit LICENSE"), (3, "mit license"), (4, "MIT-license general public license")]
    for i in range(5, 400):
        text = rng.choices(filler, k=rng.randint(0, 40))
        if i % 3 == 0:
            notice = rng.choice(list(NOTICES.values())).split()
            kept = [w for w in notice if rng.random() > rng.choice([0, 0.1, 0.2, 0.3])]
            text[len(text) // 2 : len(text) // 2] = kept
        rows.append((i, " ".join(text)))
    df = spark.createDataFrame(rows + [(None, "mit license")], "doc_id long, text string")
    got = find_licenses(df).collect()
    assert len(got) == len(rows) + 1
    texts = dict(rows) | {None: "mit license"}
    for r in got:
        assert (r["n_words"], sorted(r["starts"]), r["base_labels"], r["labels"], round(r["score"], 9)) == expected(texts[r["doc_id"]]), texts[r["doc_id"]]
    assert any(r["labels"] != r["base_labels"] for r in got)
    assert find_licenses(df.limit(0)).count() == 0

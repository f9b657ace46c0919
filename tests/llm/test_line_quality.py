from __future__ import annotations

import random
import re

from ravelin.llm.line_quality import clean_lines, measure

from .rows import ODD_TEXTS, documents, prose

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def brute(text):
    text = text or ""
    words = WORD.findall(text)
    lines = [x for x in text.split("\n") if WORD.search(x)]
    windows = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
    inside = set()
    for i, w in enumerate(windows):
        if windows.count(w) > 1:
            inside.update(range(i, i + 8))
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)),
            len(lines) - len(set(lines)), len(inside))


def test_counts(spark):
    rng = random.Random(9)
    texts = [*ODD_TEXTS, "a | b\n\na | b\r\n a | b"]
    for _ in range(30):
        part = prose(rng, 12)
        texts.append("\n".join([prose(rng, 9), part, prose(rng, 5), part, part[:40]]))
    rows = measure(documents(spark, texts)).collect()
    assert {r.doc_id: (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words)
            for r in rows} == {i: brute(t) for i, t in enumerate(texts)}


def test_bad_lines_go_and_good_documents_stay(spark):
    good = "The first line is plain prose.\nAnd the second one is, too."
    bad = {"menu": "Home | News | About | Contact", "noise": "a### b%%% c*** d&&& e$$$",
           "shout": "BUY!! NOW!! CHEAP!! PILLS!!", "stutter": "the the the the the the the",
           "boilerplate": "All rights reserved."}
    texts = [f"{good}\n{line}" for line in bad.values()] + [f"{x}\n{x}" for x in bad.values()]
    rows = sorted(clean_lines(documents(spark, [*texts, None, "", " "])).collect())
    assert all(r.quality_kept and r.clean_text == good for r in rows[:5])
    assert not any(r.quality_kept for r in rows[5:])
    assert [r.clean_text for r in rows[-3:]] == [None, "", " "]


def test_boilerplate_in_four_languages(spark):
    good = "Le premier texte est de la prose.\nUnd der zweite Satz ist auch einer."
    lines = ["Alle Rechte vorbehalten.", "Tous droits réservés.", "Aceptar cookies", "Datenschutzerklärung",
             "S’abonner", "© 2026 Beispiel GmbH", "TODOS LOS DERECHOS RESERVADOS"]
    rows = sorted(clean_lines(documents(spark, [f"{line}\n{good}" for line in lines] + ["\n".join(lines)])).collect())
    assert [r.clean_text for r in rows[:-1]] == [good] * len(lines)
    assert not rows[-1].quality_kept


def test_empty_table_and_clashing_names(spark):
    df = documents(spark, ["Some plain words."], lost=["old"], QUALITY_KEPT=["old"], n_words=["old"])
    found = measure(clean_lines(df)).collect()
    assert [(r.lost, r.quality_kept, r.n_words) for r in found] == [(0.0, True, 3)]
    assert clean_lines(df.limit(0)).count() == 0


def test_labelled_documents(spark, sf001):
    docs = clean_lines(spark.read.parquet(f"{sf001}/documents.parquet"))
    labels = spark.read.parquet(f"{sf001}/labels.parquet")
    kept = dict(docs.join(labels, "doc_id").groupBy("quality").agg({"quality_kept": "count"})
                .collect())
    right = dict(docs.filter("quality_kept").join(labels, "doc_id").groupBy("quality").count()
                 .collect())
    assert right[1] == kept[1]
    assert right.get(0, 0) < 0.2 * kept[0]

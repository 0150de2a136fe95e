"""Quality rules against plain Python, on small made-up rows with odd ones among them."""

import random
import re
from collections import Counter

import pytest

from cinelytics.llm import quality

SCHEMA = "doc_id bigint, text string, source string, n_words string, row string"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def prose(seed: int, n: int) -> str:
    """Made-up words without meaning."""
    rng = random.Random(seed)
    return " ".join("".join(rng.choice("aeiouklmnrst") for _ in range(rng.randint(1, 9))) for _ in range(n))


def measured(text: str | None) -> tuple[int, ...]:
    words = WORD.findall(text or "")
    windows = Counter(zip(words, words[1:], words[2:]))
    covered = {i + k for i in range(len(words) - 2) if windows[tuple(words[i : i + 3])] > 1 for k in range(3)}
    lines = [line for line in (text or "").split("\n") if WORD.search(line)]
    return (
        len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(covered),
    )


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    notice = "All rights reserved by the Example Press, 1999."
    menu = "\n".join(["Home | News | Sport | Weather | Letters to the editor"] * 3)
    texts = {i: f"{prose(i, 60)}\n{notice.replace('1999', str(1990 + i))}\n{prose(i + 500, 30)}" for i in range(20)}
    texts |= {20 + i: f"{prose(20 + i, 20)}\n{prose(900, 60)}" for i in range(20)}
    texts |= {40: None, 41: "", 42: " \n\t\v ", 43: "a b " * 60, 44: prose(1, 40) + "\n" + menu, 45: "x y 🎬  é " + prose(5, 70)}
    texts |= {46: prose(46, 40_000), 47: "#" * 5000, 48: "one two", 49: "\r\n".join([prose(49, 30)] * 2)}
    return [(i, t, None if i == 45 else "press", "clash", "clash") for i, t in texts.items()]


def test_measures_and_verdicts_match_plain_python(spark, rows):
    docs = spark.createDataFrame([*rows, rows[0], (None, prose(8, 60), "other", None, None)], SCHEMA).repartition(4)
    found = quality.judge(docs).collect()
    assert len(found) == len(rows) + 2
    texts = {r[0]: r[1] for r in rows} | {None: prose(8, 60)}
    for r in found:
        want = measured(texts[r.doc_id])
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == want, r.doc_id
        assert r.base_failed == (want[0] < 50 or 100 * want[4] > 50 * want[0])
        # Most of 20 to 39 is one paragraph that 20 documents share; the notice is a small part of 0 to 19.
        assert r.kept == (not r.base_failed and r.doc_id not in range(20, 40)), r.doc_id
    assert quality.judge(docs.limit(0)).count() == 0


def test_cleaned_documents_lose_frequent_lines_only(spark, rows):
    docs = spark.createDataFrame(rows, SCHEMA)
    cleaned = quality.clean(docs)
    assert cleaned.columns == docs.columns
    found = {r.doc_id: r for r in cleaned.collect()}
    assert set(found) == {*range(20), 44, 45, 46}
    assert all(found[i].text == f"{prose(i, 60)}\n{prose(i + 500, 30)}" for i in range(20))
    assert found[46].text == prose(46, 40_000) and found[46].row == "clash"


def test_copies_and_other_hosts_do_not_make_a_line_common(spark):
    same = [(i, prose(1, 80), "press", None, None) for i in range(50)]
    spread = [(100 + i, f"{prose(i, 20)}\n{prose(2, 60)}", f"host{i}", None, None) for i in range(50)]
    found = quality.judge(spark.createDataFrame(same + spread, SCHEMA)).collect()
    assert len(found) == 100 and all(r.kept and r.words_cut == 0 for r in found)


def test_verdicts_need_no_python_workers(spark, rows):
    plan = quality.judge(spark.createDataFrame(rows, SCHEMA))._jdf.queryExecution().executedPlan().toString()
    assert not re.search("Python|Pandas|Arrow", plan)

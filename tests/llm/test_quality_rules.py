"""Quality measures against plain Python, and limits that move smoothly."""

import random
import re

from unitwise.llm.quality import judge_quality, with_measures

SPACE = " \t\n\v\f\r"


def brute_force(text):
    words = re.findall(rf"[^{SPACE}]+", text or "")
    lines = [x for x in (text or "").split("\n") if x.strip(SPACE)]
    repeated = set()
    windows = [tuple(words[k : k + 5]) for k in range(len(words) - 4)]
    for k, window in enumerate(windows):
        if windows.count(window) > 1:
            repeated |= set(range(k, k + 5))
    n_repeat = len(repeated)
    return (
        len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for w in words for c in w),
        sum(line in lines[:k] for k, line in enumerate(lines)), n_repeat, len(words) < 10 or 100 * n_repeat > 20 * len(words),
    )


def test_measures_equal_plain_python(spark):
    rng = random.Random(7)
    words = ["a", "b", "c#", "d|e", "Ünï", "漢字", "\x1c", "ab c"]
    texts = [None, "", " \n ", "a b c d e a b c d e a b c d e", "x\nx\n\n x\nx "]
    texts += ["".join(rng.choice(words) + rng.choice([" ", " ", "\n", "\t\v", "\r\n"]) for _ in range(rng.choice([3, 12, 40]))) for _ in range(150)]
    docs = spark.createDataFrame([(k, t, "en", "s") for k, t in enumerate(texts)], "doc_id long, text string, lang string, source string")
    rows = judge_quality(with_measures(docs)).collect()
    names = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    assert {r.doc_id: (*[r.quality[n] for n in names], r.base_failed) for r in rows} == {k: brute_force(t) for k, t in enumerate(texts)}
    assert not any(r.kept and r.base_failed for r in rows)


def test_one_text_more_does_not_turn_a_source(spark):
    """A source whose texts are unlike its language's is judged alike with 99 and with 100 of them."""
    rng = random.Random(8)

    def text(letters):
        return " ".join("".join(rng.choices("abcdefgh", k=letters)) for _ in range(30))

    usual = [(k, text(rng.choice([4, 5, 6])), "en", "usual") for k in range(2000)]
    own = [(10_000 + k, text(rng.choice([11, 12, 13])), "en", "own") for k in range(100)]
    schema = "doc_id long, text string, lang string, source string"
    verdicts = [
        {r.doc_id: r.kept for r in judge_quality(with_measures(spark.createDataFrame(usual + own[:n], schema))).where("source = 'own'").collect()}
        for n in (98, 99, 100)
    ]
    assert all(verdicts[0][k] == verdicts[1][k] == verdicts[2][k] for k in verdicts[0])

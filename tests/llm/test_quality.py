"""Quality counts against a plain recount, and limits that follow the source."""

import random

from libretto.llm.quality import _counted, _limits, judge_quality

SCHEMA = "doc_id long, lang string, source string, text string, n string, kept string"


def recount(text):
    words = "".join(" " if c in "\t\n\v\f\r" else c for c in text or "").split(" ")
    words = [w for w in words if w]
    runs = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    repeated = {j for i, r in enumerate(runs) if runs.count(r) > 1 for j in range(i, i + 3)}
    lines = [x for x in (text or "").split("\n") if x.strip(" \t\n\v\f\r")]
    dup = sum(x in lines[:i] for i, x in enumerate(lines))
    return (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text or ""), dup, len(repeated),
            len(words) < 50 or 100 * len(repeated) > 50 * len(words), len(lines))


def test_counts(spark):
    rng = random.Random(10)
    texts = [None, "", " \n\t", "a", "a b a b a b", "  x y \n z\r\n z\r\n z"]
    texts += ["".join(rng.choice(["é", "日本", "#", "|a", " ", "\n", "b b ", " ", "ab\r"]) for _ in
                      range(rng.choice([20, 300]))) for _ in range(80)]
    rows = [(None if i == 3 else i, rng.choice([None, "en"]), None, t, "x", "x") for i, t in enumerate(texts)]
    rows.append(rows[-1])
    found = judge_quality(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted((tuple(r)[:-2] + (r.n_lines,) for r in found), key=str) == sorted(
        ((r[0], *recount(r[3])) for r in rows), key=str)
    assert not any(r.kept and r.base_failed for r in found)


def test_limits_follow_the_source(spark):
    rng = random.Random(11)

    def text(symbols):
        return " ".join(f"word{rng.randrange(9999)}" + "#" * (rng.random() < symbols) for _ in range(120))

    rows = [(i, "en", "prose", text(0.02), "", "") for i in range(400)]
    rows += [(1000 + i, "en", "code", text(0.9), "", "") for i in range(400)]
    rows += [(2000, "en", "prose", text(0.9), "", ""), (2001, "en", "new", text(0.02), "", ""),
             (2002, None, None, text(0.02), "", "")]
    kept = {r.doc_id: r.kept for r in judge_quality(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert not kept.pop(2000)
    assert all(kept.values())


def test_one_more_document_hardly_moves_the_limits(spark):
    rng = random.Random(12)
    # Made-up texts of one source with few symbols, beside a language full of them.
    rows = [(i, "en", "other", "word# " * 60 + f"x{i} " * 3, "", "") for i in range(600)]
    rows += [(1000 + i, "en", "own", " ".join(f"w{rng.randrange(999)}" for _ in range(80)), "", "") for i in range(201)]
    limits = [_limits(_counted(spark.createDataFrame(rows[:n], SCHEMA))).where("of_source = 'own'").first()
              for n in (799, 800, 801)]
    for a, b in zip(limits, limits[1:], strict=False):
        assert all(abs(x - y) < 0.02 for x, y in zip(a[2:], b[2:], strict=True))


def test_empty_table(spark):
    assert judge_quality(spark.createDataFrame([], SCHEMA)).collect() == []

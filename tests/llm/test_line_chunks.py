"""Repeated chunks of lines: shifted passages are found, single lines and first occurrences stay."""

from __future__ import annotations

import random

from assayer.llm import line_chunks

SCHEMA = "doc_id long, text string, version string, start int"


def test_chunks_cover_the_text_and_resist_shifts():
    rng = random.Random(4)
    lines = [f"line {rng.random()}" for _ in range(200)]
    own = list(line_chunks.chunks("\n".join(lines)))
    assert [x for _, c in own for x in c] == lines
    shifted = {tuple(c) for _, c in line_chunks.chunks("\n".join(["new"] * 3 + lines))}
    assert sum(tuple(c) in shifted for _, c in own) >= len(own) - 2


def test_repeated_passages_go_from_later_documents(spark):
    rng = random.Random(8)

    def lines(n):
        return [f"text {rng.random()}" for _ in range(n)]

    passage, single = lines(40), ["a common line"]
    texts = {i: lines(5) + single + passage + lines(5) + single for i in range(300)}
    rows = [(i, "\n".join(t), "v", 1) for i, t in texts.items()]
    rows += [(500, None, None, None), (501, "", "", 0), (502, "\n\n\n", "", 0), (503, "\n\n\n", "", 0)]
    rows += [(0, "\n".join(lines(9)), "v", 1), (None, "\n".join(passage), "", 0)]
    df = spark.createDataFrame(rows, SCHEMA)
    got = line_chunks.remove_repeated_chunks(df, removed="gone")
    assert got.columns == [*df.columns, "gone"] and got.count() == len(rows)
    kept = {r.doc_id: r for r in got.where("doc_id > 0").collect()}
    for i in range(1, 300):
        left = kept[i].text.split("\n")
        # The common line before the passage repeats together with it; the one at the end stands alone.
        shared = passage + single
        assert [x for x in left if x not in shared] == [x for x in texts[i] if x not in shared]
        assert left[-1] == single[0]
        assert kept[i].gone == len(texts[i]) - len(left) >= 30
    # The row without a key comes first and keeps the passage; of the rows with key 0, only the one that has it changes.
    assert got.where("doc_id is null").first().text == "\n".join(passage)
    assert {r.gone > 0: r.text for r in got.where("doc_id = 0").collect()}[False] == rows[-2][1]
    assert (kept[500].text, kept[501].text, kept[502].text, kept[503].text) == (None, "", "\n\n\n", "\n\n\n")


def test_every_run_of_two_lines_or_more_goes(spark):
    rng, texts, wanted = random.Random(2), [], []
    for i in range(400):
        lines = [f"{i} {j}" for j in range(rng.randint(2, 8))]
        if i >= 100:
            source = texts[rng.randrange(100)]
            start, n = rng.randrange(len(source)), rng.randint(1, 4)
            run = source[start : start + n]
            wanted.append("\n".join(lines if len(run) > 1 else lines[:1] + run + lines[1:]))
            lines[1:1] = run
        else:
            wanted.append("\n".join(lines))
        texts.append(lines)
    odd = ["a\na\na", "b\nb\nb\nb", "x\n\n\n\ny", "new\nx\n\n\n\ny"]
    wanted += ["a\na\na", "b\nb", "x\n\n\n\ny", "new"]
    rows = [(i, t, "", 0) for i, t in enumerate(["\n".join(t) for t in texts] + odd)]
    got = dict(line_chunks.remove_repeated_chunks(spark.createDataFrame(rows, SCHEMA)).select("doc_id", "text").collect())
    assert [got[i] for i in range(len(rows))] == wanted


def test_empty_table(spark):
    assert line_chunks.remove_repeated_chunks(spark.createDataFrame([], SCHEMA)).count() == 0

"""Token counts of flat files against splitting the whole array."""

from __future__ import annotations

import numpy as np
import pytest

from assayer.llm import token_files

SEPARATOR = 7


def lengths(ids):
    out, n = [], 0
    for i in ids:
        if i == SEPARATOR:
            out.append(n)
            n = 0
        else:
            n += 1
    return out + [n] * (n > 0)


@pytest.mark.parametrize(("dtype", "block"), [("<u2", 5), (">u2", 1), ("<u4", 64), ("<u2", 1 << 20)])
def test_lengths(spark, tmp_path, dtype, block):
    rng = np.random.default_rng(1)
    files = {
        "a": rng.integers(0, 40, 3000), "b": [SEPARATOR] * 12, "c": [1] * 50, "d": [], "e": [1, SEPARATOR],
        "f": [*[2] * 30, SEPARATOR, SEPARATOR, 3],
    }
    for name, ids in files.items():
        np.array(ids, dtype).tofile(tmp_path / name)
    blocks = token_files.read_blocks(spark, str(tmp_path), dtype, block)
    got = {}
    for r in token_files.document_lengths(blocks, SEPARATOR, dtype).orderBy("file", "document").collect():
        got.setdefault(r.file[-1], []).append((r.document, r.n_tokens))
    assert got == {name: list(enumerate(lengths(ids))) for name, ids in files.items() if len(ids)}

"""Report changes from year to year, compared with a plain version."""

import os
import re
from collections import Counter
from math import sqrt

import pytest
from marketlens.plans import analysis


def _slow(text, before):
    now, old = (re.findall(r"\w+", t.lower()) for t in (text, before))
    a, b = Counter(now), Counter(old)
    norm = sqrt(sum(n * n for n in a.values()) * sum(n * n for n in b.values()))
    runs, known = ({tuple(w[i:i + 5]) for i in range(len(w) - 4)} for w in (now, old))
    new = sorted((-n, w) for w, n in a.items() if w not in b and not re.search(r"\d", w))
    return (round(sum(n * b[w] for w, n in a.items()) / norm, 9) if norm else 0.0,
            round(len(runs - known) / len(runs), 9) if runs else None, [w for _, w in new[:10]])


def _changes(rows):
    return {(r.ticker, r.year): (round(r.similarity, 9), None if r.new_share is None else round(r.new_share, 9), r.new_words)
            for r in rows.collect()}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_job_equals_a_plain_version(spark, data_root, folder):
    root = os.path.join(data_root, folder)
    texts = {(r.business, int(r.date)): r.finan_cond_result_op for r in analysis.staged_filings(spark, root).collect()}
    expected = {(t, y): _slow(text, texts[t, y - 1]) for (t, y), text in texts.items() if (t, y - 1) in texts}
    assert expected and _changes(analysis.filing_text_change(spark, root)) == expected

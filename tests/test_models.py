"""Learning jobs: held-out quality against simple baselines."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from beatlog import plans
from tests.compare import duck
from tests.conftest import data_dir


def _auc(scores: np.ndarray, labels: np.ndarray) -> float:
    ranks = pd.Series(scores).rank().to_numpy()
    positives = labels.sum()
    negatives = len(labels) - positives
    return (ranks[labels == 1].sum() - positives * (positives + 1) / 2) / (positives * negatives)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_clearance_classifier_beats_offence_baseline(spark, folder):
    base = data_dir(folder)
    con = duck(base)
    rows = plans.clearance_classifier(spark, base).collect()
    labels = con.execute("""SELECT dr_no, CASE WHEN status IN ('IC', 'CC') THEN 0 ELSE 1 END FROM crimes_2020s""").fetchall()
    assert len(rows) == len(labels)
    assert all(0.0 <= r["p_solved"] <= 1.0 for r in rows)
    # rows come back in scan order, one per 2020s row
    scores = np.array([r["p_solved"] for r in rows])
    assert [r["dr_no"] for r in rows] == [d for d, _ in labels]
    truth = np.array([y for _, y in labels])
    baseline = np.array([s for (s,) in con.execute("""
        WITH tr AS (SELECT crm_cd, avg(CASE WHEN status IN ('IC', 'CC') THEN 0 ELSE 1 END) AS s
                    FROM crimes_2010s GROUP BY 1)
        SELECT coalesce(tr.s, 0.5) FROM crimes_2020s t LEFT JOIN tr USING (crm_cd)""").fetchall()])
    auc = _auc(scores, truth)
    assert auc >= 0.70
    assert auc >= _auc(baseline, truth) - 0.01


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_offence_model_doubles_majority_guess(spark, folder):
    base = data_dir(folder)
    con = duck(base)
    rows = plans.offence_from_mo_codes(spark, base).collect()
    truth = con.execute("SELECT dr_no, crm_cd FROM crimes_2020s WHERE mocodes IS NOT NULL").fetchall()
    assert [r["dr_no"] for r in rows] == [d for d, _ in truth]
    seen = {c for (c,) in con.execute("SELECT DISTINCT crm_cd FROM crimes_2010s WHERE mocodes IS NOT NULL").fetchall()}
    assert {r["predicted_crm_cd"] for r in rows} <= seen
    majority = con.execute("""SELECT crm_cd FROM crimes_2010s WHERE mocodes IS NOT NULL
                              GROUP BY 1 ORDER BY count(*) DESC LIMIT 1""").fetchone()[0]
    hits = np.mean([r["predicted_crm_cd"] == c for r, (_, c) in zip(rows, truth)])
    base_hits = np.mean([c == majority for _, c in truth])
    assert hits >= 2 * base_hits

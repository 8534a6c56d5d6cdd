"""Subject difficulty against a plain least-squares fit of subject and candidate effects."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.errors import PySparkException

from linetally.plans import exams
from tests.helpers import landing_rows, write_tables

LINES = ["1,A,Maths,40", "1,A,Music,80", "2,A,Maths,50", "2,B,Music , 70 ", "3,B,Maths,45", "3,B,Maths,45", "3,B,Art,60", "4,B,Art,-1", "4,B,Maths,90",
         "5,C,Law,10", "5,C,Latin,30", "6,C,Law,20", "01,A,Latin,50", "7,C,Solo,33", None]


def test_levels_equal_a_least_squares_fit(spark, tmp_path):
    tables = write_tables(spark, str(tmp_path), score_lines=landing_rows(spark, LINES))
    got = {r.subject: r for r in exams.subject_difficulty(spark, tables).collect()}
    rows = [(p[0], p[2].strip(), int(p[3])) for p in (line.split(",") for line in LINES if line) if int(p[3]) != -1]
    subjects, candidates = sorted({r[1] for r in rows}), sorted({r[0] for r in rows})
    assert sorted(got) == subjects
    # Score = level of the candidate - correction of the subject; each linked group's corrections add up to 0 over its exams.
    groups = [{"Art", "Maths", "Music"}, {"Latin", "Law"}, {"Solo"}]
    system = [[-(s == r[1]) for s in subjects] + [c == r[0] for c in candidates] for r in rows]
    system += [[1000 * sum(r[1] == s for r in rows) * (s in g) for s in subjects] + [0] * len(candidates) for g in groups]
    fit = np.linalg.lstsq(np.array(system, float), np.array([r[2] for r in rows] + [0] * len(groups), float), rcond=None)[0]
    for k, s in enumerate(subjects):
        own = [r[2] for r in rows if r[1] == s]
        assert got[s].n_exams == len(own) and got[s].mean_score == pytest.approx(np.mean(own))
        assert got[s].candidate_level == pytest.approx(np.mean(own) + fit[k], abs=1e-6)


def test_no_exams_and_malformed_lines(spark, tmp_path):
    empty = write_tables(spark, str(tmp_path / "a"), score_lines=landing_rows(spark, [None, "1,A,Art,-1"]))
    assert exams.subject_difficulty(spark, empty).collect() == []
    bad = write_tables(spark, str(tmp_path / "b"), score_lines=landing_rows(spark, ["1,A,Art,3", "1,A,Art"]))
    with pytest.raises(PySparkException, match="malformed exam line"):
        exams.subject_difficulty(spark, bad).collect()

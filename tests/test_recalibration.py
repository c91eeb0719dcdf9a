"""Thresholds under the text encoder against NumPy, and scoring of unseen messages."""

import numpy as np
import pytest
from anomalog.plans import upload_jobs
from anomalog.plans.common import ScoringContext
from anomalog.plans.recalibration_jobs import recalibrate, score_unseen_messages
from table_folders import data_dir

ROOT = data_dir("sf0.001")


def test_unknown_text_modes_and_missing_rows_are_refused(spark):
    ctx = ScoringContext(spark, ROOT)
    ctx.active.text_mode = "subject"
    with pytest.raises(ValueError, match="unknown text mode"):
        recalibrate(ctx, {ctx.active_id: ctx.active})
    ctx.active.text_mode = "composed"
    with pytest.raises(ValueError, match="not messages"):
        score_unseen_messages(ctx, upload_jobs.upload_lines(spark, ROOT), None, "")
    empty = ScoringContext(spark, ROOT)
    empty.logs = empty.logs.limit(0)
    with pytest.raises(ValueError, match="no training rows"):
        recalibrate(empty, {empty.active_id: empty.active})

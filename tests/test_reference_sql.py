"""Jobs with an exact answer against reference SQL run by DuckDB on the same tables.

Both the regular tables and the small odd copy (nulls, repeated rows and keys)
are checked.
"""

from __future__ import annotations

import pytest

from oracle import assert_same
from sketchframe.plans import admin_jobs, cms_jobs, cuckoo_jobs, tdigest_jobs, topk_jobs

CASES = {
    "spec_validate": (admin_jobs.sketch_spec_validate, admin_jobs.SPEC_VALIDATION_RESULT_SQL),
    "log_dedup": (admin_jobs.command_log_dedup, admin_jobs.LOG_DEDUP_SQL),
    "increment_validation": (cms_jobs.cms_increment_validation, cms_jobs.INCREMENT_VALIDATION_SQL),
    "cms_info": (cms_jobs.cms_info, cms_jobs.CMS_INFO_SQL),
    "topk_info": (topk_jobs.topk_info, topk_jobs.TOPK_INFO_SQL),
    "value_validation": (tdigest_jobs.tdigest_value_validation, tdigest_jobs.VALUE_VALIDATION_SQL),
    "min_max": (tdigest_jobs.tdigest_min_max, tdigest_jobs.MIN_MAX_SQL),
    "op_quarantine": (cuckoo_jobs.cuckoo_op_quarantine, cuckoo_jobs.OP_QUARANTINE_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_job_equals_reference_sql(spark, sf_small, odd_dir, name):
    job, sql = CASES[name]
    for folder in (sf_small, odd_dir):
        assert_same(job(spark, folder), folder, sql) >= 0

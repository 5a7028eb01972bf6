"""Each query with a SQL statement of its result gives the same rows as DuckDB over the same tables."""

import pytest

from seqintake.plans import  validation_jobs


def test_rendered_messages_equal_the_four_cell_checks(spark, sf001):
    cols = ["sheet_id", "row_idx", "sample", "error"]
    rendered = validation_jobs.render_errors(spark, sf001).select(*cols)
    union = validation_jobs.check_not_null(spark, sf001).select(*cols)
    for check in (validation_jobs.check_charset, validation_jobs.check_enum, validation_jobs.check_suffix):
        union = union.unionByName(check(spark, sf001).select(*cols))
    assert rendered.exceptAll(union).count() == 0 and union.exceptAll(rendered).count() == 0

from unittest import mock

import pytest

from roundstats.ml import encoding
from roundstats.ml.encoding import LABEL, NUMERIC_FEATURES
from roundstats.plans.curation_sql import CURATE_APPEARANCES_SQL


def test_wide_format_has_no_column_limit_by_default(spark):
    numeric_exprs = (f"double(id) AS {name}" for name in (LABEL, *NUMERIC_FEATURES))
    df = spark.range(20_001).selectExpr(
        *numeric_exprs, "string(id) AS apelido", "1L AS clube_id", "'ata' AS posicao_id"
    )
    columns = encoding.to_wide_format(df).columns
    assert columns[6:] == [
        *sorted(f"apelido_{n}" for n in range(20_001)),
        "clube_id_1",
        "posicao_id_ata",
    ]
    with mock.patch.object(encoding, "_WIDE_CELLS_PER_TASK", 100):
        assert (
            encoding.to_wide_format(df.filter("id < 50")).rdd.getNumPartitions()
            >= 50 * 58 / 100
        )

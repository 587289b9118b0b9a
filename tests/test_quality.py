import os

import pytest

from shaftwatch.plans import quality
from tests.conftest import data_root
from tests.support import check_against_sql


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_data_completeness_matches_sql(spark, folder):
    base = os.path.join(data_root(), folder)
    n = check_against_sql(quality.data_completeness(spark, base), base,
                          quality.DATA_COMPLETENESS_SQL)
    assert n > 0

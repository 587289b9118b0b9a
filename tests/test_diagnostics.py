import os

import pytest

from shaftwatch.plans import diagnostics as DG
from tests.conftest import data_root
from tests.support import check_against_sql


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_tier_excursions_match_sql(spark, folder):
    base = os.path.join(data_root(), folder)
    n = check_against_sql(DG.tier_excursions(spark, base), base, DG.TIER_EXCURSIONS_SQL)
    assert n > 0


def test_sensor_drift_matches_sql(spark, sf_dir):
    n = check_against_sql(DG.sensor_drift(spark, sf_dir), sf_dir, DG.SENSOR_DRIFT_SQL, tol=1e-6)
    assert n > 0

"""Jobs over the feed tables compared with their reference SQL, on the
smallest scale and on the odd tables (nulls, repeated rows and keys)."""

import pytest

from aerostat.plans import  ingest
from aerostat.plans import reference_sql as R
from tests import oracle


def test_old_state_versions_expire(spark, tables_root):
    d = f"{tables_root}/odd"
    oracle.assert_same_rows(ingest.expire_state_versions(spark, d), oracle.duck(d), R.EXPIRE_STATE_VERSIONS)

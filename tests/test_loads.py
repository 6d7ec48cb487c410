import dataclasses

import pytest

from sparkmart.plans.full_load import MarketSources, run_full_load
from tests.builders import answer, parse_ts
from tests.compare import rows

AS_OF = parse_ts("2025-06-28")


@pytest.mark.parametrize(
    "change",
    [
        {"as_of": parse_ts("2025-07-01")},
        {"period": "1mo"},
        {"symbols": ["A", "C"]},
        {"watch_list": {"B": "b"}},
    ],
)
def test_resume_rejects_changed_arguments(warehouse, change):
    load_kwargs = {
        "symbols": ["A", "B"],
        "period": "5d",
        "as_of": AS_OF,
        "warehouse": warehouse,
    }
    unavailable_sources = MarketSources(None, None, None)
    with pytest.raises(AttributeError):
        run_full_load(unavailable_sources, **load_kwargs)
    with pytest.raises(ValueError, match=f"began with {min(change)}"):
        run_full_load(unavailable_sources, **load_kwargs | change, resume=True)

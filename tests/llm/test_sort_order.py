import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from rodante.llm.arrays import stable_argsort

INT64_VALUES = st.sampled_from([-(2**63), -1, 0, 2**63 - 1]) | st.integers(
    -(2**63), 2**63 - 1
)


@settings(deadline=None)
@given(st.lists(st.tuples(st.integers(-2, 2), INT64_VALUES, INT64_VALUES)))
def test_packed_key_sort_matches_lexsort(rows):
    small, signed, unsigned = np.array(rows, np.int64).reshape(-1, 3).T
    keys = small.astype(np.int32), signed, unsigned.astype(np.uint64)
    for start in range(len(keys)):
        assert (
            stable_argsort(*keys[start:]).tolist()
            == np.lexsort(keys[start:][::-1]).tolist()
        )

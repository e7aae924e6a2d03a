import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from rodante.llm.words import Words


@settings(deadline=None)
@given(
    st.lists(
        st.lists(
            st.sampled_from(["a", "b", "\0", "é", "aaaaaaaa", "bbbbbbbb", " "])
        ).map("".join)
    )
)
def test_word_digests_are_consistent_and_collision_free(texts):
    words = Words.between_spaces(pa.array(texts, pa.string()))
    tokens = words.spelled(0, len(words.starts))
    digests = words.digests.tolist()
    assert (
        len(set(tokens))
        == len(set(digests))
        == len(set(zip(tokens, digests, strict=True)))
    )

import pytest

from claimloom.llm.blocks import BLOCK_BYTES_KEY, MAX_FAN_OUT_KEY


@pytest.fixture(params=["one block a task", "many blocks"])
def any_blocks(request: pytest.FixtureRequest, configure) -> None:
    """Run a test with the default block size, then with a few documents per block and a two-hop shuffle."""
    if request.param == "many blocks":
        configure(BLOCK_BYTES_KEY, 3000)
        configure(MAX_FAN_OUT_KEY, 16)

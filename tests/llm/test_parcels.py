import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest

from claimloom.llm.parcels import Mail, Route


def group_by_address(tables):
    messages = pa.concat_tables(tables)
    return {
        key.as_py(): messages.filter(pc.equal(messages["address"], key))
        for key in messages["address"].unique()
    }


@pytest.mark.parametrize(("widest", "hops"), [(64, 1), (8, 2), (4, 3)])
def test_routing_delivers_all_values_in_order_with_bounded_fan_out(widest, hops):
    rng = np.random.default_rng(0)
    route = Route.among(60, widest)
    recipients = np.sort(rng.integers(0, 60, (60, 500)))
    values = rng.integers(-(2**63), 2**63, recipients.shape) >> rng.integers(
        0, 64, (60, 1)
    )
    outgoing = [
        route.post(Mail.to(recipients[sender], sender << 20, [values[sender]]))
        for sender in range(60)
    ][::-1]
    assert route.hops == hops and max(map(len, outgoing)) <= widest
    for hop in range(2, hops + 1):
        outgoing = [
            route.post(Mail.of(messages), hop)
            for messages in group_by_address(outgoing).values()
        ]
        assert max(map(len, outgoing)) <= 3 * widest

    received = {
        address: Mail.of(messages).columns[0].tolist()
        for address, messages in group_by_address(outgoing).items()
    }
    assert received == {
        recipient: values[recipients == recipient].tolist() for recipient in range(60)
    }

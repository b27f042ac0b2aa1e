from random import Random

from perdure.operators.invokes import match_responses
from tests.rows import timestamp_at, create_df, values

MESSAGES_SCHEMA = """
    seq bigint, op_action string, ts timestamp,
    execution_id bigint, op_id string, function_name string, error_type string
"""


def test_matches_responses_in_long_operation_with_out_of_order_timestamps(spark):
    rng = Random(5)
    actions = rng.choices(["START", "SUCCEED"], k=1_200)
    seconds = [
        rng.randrange(1_000 if action == "START" else 30_000) for action in actions
    ]
    messages = create_df(
        MESSAGES_SCHEMA,
        [
            (seq, actions[seq], timestamp_at(seconds[seq]), 1, "a")
            for seq in range(len(actions))
        ],
    )

    def find_response_seq(seq):
        candidate_seqs = (
            n for n in range(seq, len(actions)) if actions[n] == "SUCCEED"
        )
        return next(
            (n for n in candidate_seqs if seconds[n] <= seconds[seq] + 60), None
        )

    expected = [
        (seq, find_response_seq(seq))
        for seq, action in enumerate(actions)
        if action == "START"
    ]
    assert (
        max(response_seq - seq for seq, response_seq in expected if response_seq) > 100
    )
    assert values(match_responses(messages, 60), "seq", "response.seq") == expected

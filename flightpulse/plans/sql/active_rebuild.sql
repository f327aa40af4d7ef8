WITH {{expected_state}}
SELECT * FROM expected_state

WITH {{states}}
SELECT poll_id, state_index, make_timestamp(epoch_seconds * 1000000) AS snapshot_time,
       * EXCLUDE (poll_id, state_index, epoch_seconds)
FROM states

"""The live job on Structured Streaming: a multiplexed message stream settled
per series in group state, closed buckets released once, bars built with the
same aggregate expressions as the batch jobs and appended replay-safely."""

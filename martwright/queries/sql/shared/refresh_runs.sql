-- The three runs of the replayed refresh.
SELECT run_number::BIGINT AS run_number, run_time::TIMESTAMP AS run_time
FROM (VALUES (1, '2023-07-01'), (2, '2024-04-01'), (3, '2024-04-02')) AS runs(run_number, run_time)

"""Run timestamps used by the queries that replay the collected history."""

from datetime import datetime

MID_2022 = datetime(2022, 7, 1)
START_OF_2023 = datetime(2023, 1, 1)
MID_2023 = datetime(2023, 7, 1)
AUTUMN_2023 = datetime(2023, 10, 1)
END_OF_HISTORY = datetime(2024, 4, 1)
DAY_AFTER_HISTORY = datetime(2024, 4, 2)

# An initial load, a catch-up load, and a run with no new data.
REFRESH_TIMES = (MID_2023, END_OF_HISTORY, DAY_AFTER_HISTORY)

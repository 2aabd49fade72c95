"""jobtide: a Spark job suite that turns job-portal listing pages into a rolling offer snapshot.

Pages are cut into cards, cards are conformed to the 12-column offer layout, landed as daily
CSV drops, and drops are merged into a snapshot that keeps the latest sighting of each offer
for 21 days, in batch or with Structured Streaming.
"""

__all__ = ["schema"]

"""Structured Streaming jobs that keep warehouse tables up to date as files arrive.

They apply the same transformations as the batch loads. Sales lines can arrive more than a year late
or have arbitrary dates, so no job uses a watermark and late data is never dropped.
"""

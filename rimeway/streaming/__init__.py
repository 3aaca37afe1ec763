"""Structured Streaming jobs that incrementally update warehouse tables as files arrive.

Observations can arrive days late and must never be dropped, so a watermark could never evict
operator state. Observation jobs therefore keep their state in warehouse tables partitioned by day.
Each micro-batch scans only the affected partitions, and shuffles and writes only its own keys.
"""

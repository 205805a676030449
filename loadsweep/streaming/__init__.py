"""Streaming tables whose results are correct regardless of micro-batch boundaries and restarts.

Log lines can be duplicated and arrive weeks late. When such rows must still be included, a watermark would drop them,
and state without a watermark would grow unbounded. The tables in `live_table` therefore merge each micro-batch into
persisted tables using idempotent steps, and accept input in any order.

For time-driven logic, such as deadlines and sliding windows, the streams in `stateful` use Spark's state store,
watermarks and timers. They require input in arrival order.
"""

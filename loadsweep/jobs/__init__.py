"""Batch jobs: each reads its inputs, runs the operators and writes named results to an output folder.

Rerunning a job overwrites its results. Jobs also write out the records they quarantine and log a
warning with the count.
"""

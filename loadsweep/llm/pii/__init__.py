"""Detection and masking of personally identifiable information (PII).

`patterns` detects fixed-format PII, and `tagger` detects values that only approximate a format. `examples` provides
the tagger's labelled training data, and `detection` applies both detectors to DataFrames.
"""

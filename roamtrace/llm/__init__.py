"""Jobs that prepare a text corpus for training a language model.

    extraction       main content extraction from web pages
    filters          quality rules with adaptive thresholds; dated URL lists
    filter_audit     removals under every filter ordering, and per-filter Shapley values
    duplicates       near-duplicate document detection
    passages         duplicate passage detection across and within documents
    decontamination  benchmark contamination detection
    privacy          PII detection and masking
    languages        language identification
    classifiers      model-based quality scoring
    resampling       document resampling towards a target distribution
    tokens           byte-pair encoding and decoding; token counts

The operators take a DataFrame of documents with an integer `doc_id` and a string `text`. Each has
a corresponding job that runs it on a directory of tables. Nothing else in the library depends on
this subpackage.

Texts are never truncated, and empty input produces empty output. Each operator documents how it
handles nulls, duplicate rows and extra columns.
"""

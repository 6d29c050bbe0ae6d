"""DataFrame -> DataFrame building blocks and pyspark.ml stages.

``features`` (customer features, RFM), ``profile`` and ``distributions``
(reports), ``preprocess`` (fitted stages), ``segment`` (k-means and the proxy
label), ``evaluate`` and ``ordering`` (split, metrics, exact ranks and
quantiles), ``models`` (training, comparison, scoring), ``scorecard`` (binning by
weight of evidence), ``txn_model_inputs``
and ``smote`` (transaction-level modelling inputs).
"""

"""DataFrame-in, DataFrame-out operators: cleaning, reports, records, sampling, features, models, evaluation."""

"""Next-day prediction models.

Spark builds, splits and scales the datasets, distributes tickers across tasks, and evaluates and stores the
results (`per_ticker`, `fitting`, `validation`, `pooled`). Each task fits the models for its tickers with
NumPy (`linear`, `logistic`, `boosting`, `neural`). MLlib fits one model per job, which would require a job per
ticker; here a single job fits all tickers.
"""

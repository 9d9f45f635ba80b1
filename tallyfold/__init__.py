"""tallyfold: tabular learning and text-stream counting on Spark DataFrames.

The package turns raw delimited and LIBSVM lines into labelled examples,
splits, rebalances, scales and projects them, fits linear models, trees and
clusterings, measures them, and counts words, events and tags over streams.

Layout:
    sources    -- line tables, parsers with quarantine, LIBSVM folders
    functions  -- column expressions (tokens, draws, labels, text)
    operators  -- sampling, features, metrics, model fitting
    streaming  -- stream sources, windowed counts, idempotent sinks
    plans      -- whole jobs, one function per named query (spark, data_dir)
"""

from tallyfold.session import build_session, work_dir

__all__ = ["build_session", "work_dir"]

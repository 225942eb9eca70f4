"""Python kernels that run on executors: order-dependent scheduling and per-series model fitting."""

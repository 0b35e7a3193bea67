"""DataFrame operators: bars, series, flows, liquidity, signals and evaluation."""

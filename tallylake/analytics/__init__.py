"""Risk, behaviour and firm-wide analyses of the trade history."""

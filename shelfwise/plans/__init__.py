"""Supply-chain models built from the generic operators."""

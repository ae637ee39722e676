"""Jobs that build multiple models: full, gated, partial, nightly and development builds."""

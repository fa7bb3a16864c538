"""Business reports, implemented as functions over the lake's tables."""

"""The batch refresh: build, acceptance gate and cutover."""

"""DataFrame operators over journals, histories, fan-outs, callbacks and logs."""

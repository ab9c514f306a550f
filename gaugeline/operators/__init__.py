"""DataFrame -> DataFrame operators of the telemetry pipeline. Each works on
batch and streaming DataFrames alike unless its docstring says otherwise."""

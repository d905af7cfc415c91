"""DataFrame operators over keyed time series. Each takes and returns DataFrames."""

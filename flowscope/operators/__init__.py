"""DataFrame operators. Each takes a DataFrame (plus column parameters whose
defaults fit the flow table) and returns a lazy DataFrame, so they chain with
``DataFrame.transform``."""

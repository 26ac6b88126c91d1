"""Models trained on staged trips.

The four trip models are standard ``PipelineModel`` objects that include their feature engineering stages, so
``PipelineModel.load(path).transform(staged)`` scores trips without depending on this package.
"""

"""The dataset jobs: one function of ``(spark, data_dir)`` per report, plus generic workflows.

* ``wine``    red-wine lab samples: cleaning, summaries, linear and logistic models, PCA
* ``neo``     the asteroid close-approach feed: current versions, flags, splits, trees, forests
* ``possum``  the possum field sheet: cleaning, typing, the coded age regression
* ``cells``   raw comma-separated biopsy lines: parsing and a logistic hold-out
* ``survey``  raw whitespace-aligned survey lines: parsing, sentinels, categories, logistic fit
* ``workflows`` the dataset-independent train → score → evaluate flows
"""

SELECT * FROM model_figures

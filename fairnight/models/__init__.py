"""Price models: preprocessing, training, out-of-fold prediction and flagging of underpriced listings."""

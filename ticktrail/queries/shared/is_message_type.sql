$1 IN ('text', 'interactive', 'button', 'image', 'document', 'audio', 'hsm', 'template', 'video',
       'voice', 'sticker', 'contacts', 'reaction')
